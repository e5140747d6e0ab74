"""DuckDB SQL reference queries that reproduce the ``drift`` results exactly."""

from holdfast.queries.ingestion_sql import EXPLODE_PREDICT_PAYLOADS
from holdfast.queries.shared_sql import (
    JSON_NUMERIC_TYPES,
    REQUESTS_CTE,
    WEEK_START,
    finite_values_query,
    gauge_ks_query,
)
from holdfast.telecom import CONTINUOUS_FEATURES, FEATURES, LABEL

_NUMERIC_FEATURES = (*CONTINUOUS_FEATURES, "no_internet_service", "paperless_billing")
_ALL_COLUMNS = (*FEATURES, LABEL)


def _baseline_and_production_ctes(columns) -> str:
    return f"""
features AS (SELECT unnest({list(columns)}) AS feature),
baseline AS ({finite_values_query("feature_baseline", columns, "row_id,")}),
production AS ({finite_values_query("production_records", columns, f"row_id, {WEEK_START} AS week_start,")})"""


_BIN_CTES = """
sorted AS (SELECT feature, list(value ORDER BY value) AS xs, count(*) - 1 AS last FROM baseline GROUP BY 1),
places AS (SELECT feature, xs, d * last // 10 + 1 AS i, d * last % 10 / 10 AS t FROM sorted, range(11) deciles(d)),
cuts AS (SELECT DISTINCT feature, if(t = 0, xs[i], xs[i] + (xs[i + 1] - xs[i]) * t) AS low FROM places),
edges AS (
    SELECT feature, (row_number() OVER w)::INT AS bin_no, low, lead(low) OVER w AS high,
           lead(low, 2) OVER w IS NULL AS closed
    FROM cuts WINDOW w AS (PARTITION BY feature ORDER BY low) QUALIFY high IS NOT NULL),
bins AS (
    SELECT e.*, count(value) AS baseline_rows
    FROM edges e LEFT JOIN baseline v ON v.feature = e.feature AND value >= low AND (value < high OR closed)
    GROUP BY ALL)"""
_IN_BIN = "value >= low AND (value < high OR closed AND value = high)"


def _psi_query(keys: str, source: str, condition: str) -> str:
    """Build a query for PSI grouped by ``keys``, joining production values to the ``source`` bins on ``condition``."""
    return f"""
    SELECT {keys}, if(max(size) = 0, 0, sum((p - b) * ln(p / b))) AS psi
    FROM (SELECT *, greatest(n / greatest(sum(n) OVER w, 1), 1e-6) AS p,
                 greatest(baseline_rows / sum(baseline_rows) OVER w, 1e-6) AS b
          FROM (SELECT s.*, count(value) AS size, count(*) FILTER ({_IN_BIN}) AS n
                FROM {source} s LEFT JOIN production v ON v.feature = s.feature AND {condition} GROUP BY ALL)
          WINDOW w AS (PARTITION BY {keys}))
    GROUP BY {keys}"""


PSI_DRIFT_CHECK = f"""
WITH {_baseline_and_production_ctes((*_NUMERIC_FEATURES, LABEL))}, {_BIN_CTES},
scores AS (SELECT feature, coalesce(psi, 0) AS psi
           FROM features LEFT JOIN ({_psi_query("feature", "bins", "true")}) USING (feature))
SELECT *, avg(psi) OVER () AS mean_psi, max(psi) OVER () AS max_psi, max_psi >= 0.2 AS is_drift FROM scores
"""

WEEKLY_PSI = f"""
WITH {_baseline_and_production_ctes(CONTINUOUS_FEATURES)}, {_BIN_CTES},
weeks AS (SELECT DISTINCT {WEEK_START} AS week_start, feature FROM production_records, features),
weekly_bins AS (SELECT * FROM weeks JOIN bins USING (feature)),
alone AS ({_psi_query("week_start, feature", "weekly_bins", "v.week_start = s.week_start")}),
so_far AS ({_psi_query("week_start, feature", "weekly_bins", "v.week_start <= s.week_start")})
SELECT week_start, feature, coalesce(alone.psi, 0) AS week_psi, coalesce(so_far.psi, 0) AS cumulative_psi,
       max(cumulative_psi) OVER (PARTITION BY week_start) >= 0.2 AS is_drift
FROM weeks LEFT JOIN alone USING (week_start, feature) LEFT JOIN so_far USING (week_start, feature)
"""

BASELINE_HISTOGRAMS = f"""
WITH {_baseline_and_production_ctes(CONTINUOUS_FEATURES)}, {_BIN_CTES}
SELECT * EXCLUDE (size), (size - sum(production_rows) OVER (PARTITION BY feature))::BIGINT AS production_outside
FROM (SELECT feature, bin_no, low, high, baseline_rows,
             count(*) FILTER ({_IN_BIN}) AS production_rows, count(value) AS size
      FROM bins LEFT JOIN production USING (feature) GROUP BY ALL)
"""

_DRIFT_METRIC_CTES = """
counts AS (
    SELECT feature, value, sum(b)::DOUBLE AS b, sum(1 - b)::DOUBLE AS s
    FROM (SELECT feature, value, 1 AS b FROM baseline UNION ALL SELECT feature, value, 0 FROM production) GROUP BY ALL),
shares AS (
    SELECT *, nullif(sum(b) OVER whole, 0) AS n, nullif(sum(s) OVER whole, 0) AS m,
           sum(b) OVER w / n AS b_through, sum(s) OVER w / m AS s_through, lead(value) OVER w - value AS width,
           (b / n + s / m) / 2 AS middle, (b + s) / (n + m) AS pooled
    FROM counts WINDOW whole AS (PARTITION BY feature), w AS (PARTITION BY feature ORDER BY value)),
measures AS (
    SELECT feature, coalesce(max(n), 0)::BIGINT AS baseline_count, coalesce(max(m), 0)::BIGINT AS sample_count,
           count(value) AS k, max(greatest(abs(b_through - s_through), abs(b_through - s_through + s / m))) AS ks,
           max(abs(b_through - s_through)) AS ks_standard, sum(abs(b_through - s_through) * width) AS area,
           sum(b / n * ln(if(b = 0, 1, b / n / middle)) + s / m * ln(if(s = 0, 1, s / m / middle))) / 2 AS divergence,
           sum((b - n * pooled) ** 2 / (n * pooled) + (s - m * pooled) ** 2 / (m * pooled)) AS pearson
    FROM features LEFT JOIN shares USING (feature) GROUP BY 1)"""

KS_STATISTIC = f"""
WITH {_baseline_and_production_ctes(_NUMERIC_FEATURES)}, {_DRIFT_METRIC_CTES} SELECT feature, baseline_count, sample_count, ks, ks_standard FROM measures
"""

COLUMN_DRIFT_DISTANCES = f"""
WITH {_baseline_and_production_ctes(_ALL_COLUMNS)}, {_DRIFT_METRIC_CTES}
SELECT feature AS column_name, if(k > 5, 'wasserstein', 'jensen_shannon') AS method,
       if(k > 5, area / greatest(deviation, 0.001), sqrt(abs(divergence))) AS score,
       coalesce(score >= 0.1, false) AS drifted
FROM measures LEFT JOIN (SELECT feature, stddev_pop(value) AS deviation FROM baseline GROUP BY 1) USING (feature)
"""

# The chi-square p-value is one minus the regularized lower incomplete gamma function, computed as a series.
COLUMN_DRIFT_TESTS = f"""
WITH {_baseline_and_production_ctes(_ALL_COLUMNS)}, {_DRIFT_METRIC_CTES},
scaled AS (
    SELECT *, ks_standard * sqrt(baseline_count * sample_count / (baseline_count + sample_count)) AS x,
           pearson / 2 AS h, (k - 1) / 2 AS a
    FROM measures),
tails AS (
    SELECT *, CASE WHEN pearson IS NULL THEN NULL
                   WHEN k > 5
                   THEN if(x < 0.1, 1, 2 * list_sum([(-1) ** (j - 1) * exp(-2 * (j * x) ** 2) FOR j IN range(1, 200)]))
                   WHEN h < 1e-30 THEN 1 WHEN h > 100 THEN 0
                   ELSE 1 - list_sum([exp((a + j) * ln(h) - h - lgamma(a + j + 1)) FOR j IN range(500)]) END AS tail
    FROM scaled)
SELECT feature AS column_name, CASE WHEN k > 5 THEN 'ks' WHEN k > 2 THEN 'chi_square' ELSE 'z' END AS method,
       CASE WHEN k > 5 THEN ks_standard WHEN k > 2 THEN pearson ELSE sqrt(pearson) END AS statistic,
       if(tail < 1e-9, 0, tail) AS p_value, coalesce(tail < 0.05, false) AS drifted
FROM tails
"""

TARGET_DRIFT = f"""
WITH base AS (
    SELECT churn, count(*) / sum(count(*)) OVER () AS share FROM feature_baseline WHERE churn IS NOT NULL GROUP BY 1),
weekly AS (
    SELECT week_start, churn, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
    FROM (SELECT {WEEK_START} AS week_start, churn FROM production_records WHERE churn IS NOT NULL) GROUP BY 1, 2),
grid AS (SELECT week_start, churn FROM weekly UNION SELECT week_start, base.churn FROM weekly, base),
shares AS (
    SELECT week_start, churn, if(EXISTS (FROM base), coalesce(base.share, 0), NULL) AS p, coalesce(weekly.share, 0) AS q
    FROM grid LEFT JOIN weekly USING (week_start, churn) LEFT JOIN base USING (churn))
SELECT week_start, churn, p AS baseline_share, q AS production_share,
       sqrt(abs(sum(p * ln(if(p = 0, 1, 2 * p / (p + q))) + q * ln(if(q = 0, 1, 2 * q / (p + q))))
                OVER (PARTITION BY week_start)) / 2) AS distance,
       coalesce(distance >= 0.1, false) AS drifted
FROM shares
"""


def _pairwise_correlation_query(source: str) -> str:
    return f"""
    SELECT a.feature AS column_a, b.feature AS column_b,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS {source}_corr
    FROM {source} a JOIN {source} b ON a.row_id = b.row_id AND a.feature < b.feature GROUP BY ALL"""


CORRELATION_CHANGE = f"""
WITH {_baseline_and_production_ctes(_ALL_COLUMNS)}
SELECT *, production_corr - baseline_corr AS corr_change
FROM (SELECT a.feature AS column_a, b.feature AS column_b FROM features a JOIN features b ON a.feature < b.feature)
LEFT JOIN ({_pairwise_correlation_query("baseline")}) USING (column_a, column_b)
LEFT JOIN ({_pairwise_correlation_query("production")}) USING (column_a, column_b)
"""

# Two as-of joins keep this query cheap: in the interval below a sample value, the CDF distance peaks
# at the interval's last baseline value, so it is evaluated there and at the sample value itself.
REQUEST_DRIFT = f"""
WITH records AS (SELECT DISTINCT * FROM scored_log),
baseline AS (
    SELECT DISTINCT feature, value, cume_dist() OVER (PARTITION BY feature ORDER BY value) AS share
    FROM ({finite_values_query("feature_baseline", CONTINUOUS_FEATURES)})),
samples AS (
    SELECT *, cume_dist() OVER w AS through,
           (rank() OVER w - 1) / count(*) OVER (PARTITION BY request_id, feature) AS below
    FROM ({finite_values_query("records", CONTINUOUS_FEATURES, "request_id,")})
    WINDOW w AS (PARTITION BY request_id, feature ORDER BY value)),
gaps AS (
    SELECT s.*, greatest(abs(coalesce(b.share, 0) - through), abs(coalesce(b.share, 0) - below),
                         abs(coalesce(a.share, 0) - below)) AS gap
    FROM samples s
    ASOF LEFT JOIN baseline b ON s.feature = b.feature AND s.value >= b.value
    ASOF LEFT JOIN baseline a ON s.feature = a.feature AND s.value > a.value)
SELECT request_id, feature, count(*) AS sample_count, avg(value) AS sample_mean,
       if(feature IN (SELECT feature FROM baseline), max(gap), NULL) AS ks
FROM gaps GROUP BY 1, 2
"""

_BASELINE_POST_CTES = f"""{REQUESTS_CTE},
offered AS (
    SELECT payload_id, ts, if(list_contains(json_keys(request), 'numeric'), request -> 'numeric', '{{}}') AS lists
    FROM requests WHERE endpoint = '/monitoring/baseline' AND request IS NOT NULL),
entries AS (
    SELECT payload_id, entry.key AS feature, entry.type AS kind,
           [if(json_type(x) IN {JSON_NUMERIC_TYPES}, try_cast(x::VARCHAR AS DOUBLE), 'nan')
            FOR x IN json_extract(entry.value, '$[*]')] AS numbers
    FROM offered, json_each(lists) entry),
posts AS (
    SELECT payload_id, ts, lead(ts) OVER (ORDER BY ts, payload_id) AS valid_to FROM offered
    WHERE json_type(lists) = 'OBJECT' AND payload_id NOT IN (
        SELECT payload_id FROM entries WHERE kind <> 'ARRAY' OR len([x FOR x IN numbers IF NOT isfinite(x)]) > 0))
"""

REPLACE_DRIFT_BASELINE = f"""
WITH {_BASELINE_POST_CTES}
SELECT payload_id, feature, ts AS valid_from, valid_to, len(numbers) AS value_count, list_sort(numbers) AS sorted_values
FROM posts JOIN entries USING (payload_id)
"""

PAYLOAD_DRIFT_AS_OF = f"""
WITH {_BASELINE_POST_CTES},
unpacked AS ({EXPLODE_PREDICT_PAYLOADS}),
matched AS (
    SELECT *, (SELECT max((p.ts, p.payload_id)) FROM posts p
               WHERE (p.ts, p.payload_id) < (r.ts, r.payload_id))[2] AS baseline_id
    FROM unpacked r),
samples AS ({finite_values_query("matched", CONTINUOUS_FEATURES, "payload_id, baseline_id,")}),
baselines AS (SELECT payload_id AS baseline_id, feature, unnest(numbers) AS value FROM entries)
SELECT * FROM ({gauge_ks_query("payload_id, feature, baseline_id", "feature, baseline_id")}) WHERE ks IS NOT NULL
"""
