"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
WHITESPACE_CHARS = r"\s\x0b\x{85}\p{Z}\x{feff}"
EMAIL_PATTERN = (
    rf"[^@{WHITESPACE_CHARS}]+@[^@{WHITESPACE_CHARS}]+\.[^@{WHITESPACE_CHARS}]+"
)
TICK_US = 15_000_000
LATENCY_BOUNDS_SQL = "[0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10]::DOUBLE[]"
COUNTER_PATTERN = (
    r'http_requests_total\{handler="([^"]+)",method="([^"]+)",status="([^"]+)"\}'
)
GAUGE_PATTERN = r'(feature_drift_statistic|feature_mean)\{feature=".*"\}|model_accuracy'
UTC_TIME = "make_timestamp(epoch_us(ts))"
WEEK_START = f"date_trunc('week', {UTC_TIME})::DATE"


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def parse_decimal(text_expr: str) -> str:
    return finite_or_null(
        f"CASE WHEN regexp_full_match({text_expr}, ' *{DECIMAL_PATTERN} *') THEN try_cast(trim({text_expr}) AS DOUBLE) END"
    )


def finite_values_query(table: str, columns, select_prefix: str = "") -> str:
    """Build a query that unpivots finite values to ``feature`` and ``value``, after the ``select_prefix`` columns."""
    column_template = f"SELECT {select_prefix} '$' AS feature, $::DOUBLE AS value FROM {table} WHERE isfinite($::DOUBLE)"
    return expand_template(column_template, columns, " UNION ALL ")


def gauge_ks_query(sample_key: str, baseline_key: str) -> str:
    """Build a brute-force query over ``samples`` and ``baselines`` for each sample's size, mean and KS statistic."""
    return f"""
    WITH sizes AS (SELECT {sample_key}, count(*) AS sample_count, avg(value) AS sample_mean FROM samples GROUP BY ALL),
    baseline_counts AS (SELECT {baseline_key}, value, count(*) AS b FROM baselines GROUP BY ALL),
    pooled AS (
        SELECT {sample_key}, value, sum(b) AS b, sum(s) AS s
        FROM (SELECT {sample_key}, value, b, 0 AS s FROM sizes JOIN baseline_counts USING ({baseline_key})
              UNION ALL SELECT {sample_key}, value, 0, 1 FROM samples)
        GROUP BY ALL),
    shares AS (
        SELECT {sample_key}, sum(b) OVER so_far / nullif(sum(b) OVER whole, 0) AS b_through,
               sum(s) OVER so_far / sum(s) OVER whole AS s_through,
               (sum(s) OVER so_far - s) / sum(s) OVER whole AS s_below
        FROM pooled WINDOW whole AS (PARTITION BY {sample_key}), so_far AS (PARTITION BY {sample_key} ORDER BY value))
    SELECT {sample_key}, sample_count, sample_mean, max(greatest(abs(b_through - s_through), abs(b_through - s_below))) AS ks
    FROM sizes JOIN shares USING ({sample_key}) GROUP BY ALL"""


PAGE_SAMPLES = f"""
page_lines AS (
    SELECT scrape_id, instance_name, ts, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT DISTINCT scrape_id, instance_name, ts, string_split(body, chr(10)) AS parts FROM metric_scrapes)),
page_samples AS (
    SELECT * FROM (
        SELECT * EXCLUDE (line), regexp_extract(line, '^(.*) ({DECIMAL_PATTERN})$', 1) AS series,
               try_cast(regexp_extract(line, '^(.*) ({DECIMAL_PATTERN})$', 2) AS DOUBLE) AS value
        FROM page_lines)
    WHERE isfinite(value)),
counters AS (
    SELECT *, regexp_extract(series, '{COUNTER_PATTERN}', 1) AS handler, regexp_extract(series, '{COUNTER_PATTERN}', 2) AS method,
           regexp_extract(series, '{COUNTER_PATTERN}', 3) AS status
    FROM page_samples WHERE regexp_full_match(series, '{COUNTER_PATTERN}')),
gauges AS (
    SELECT instance_name, series, ts, epoch_us(ts) AS us, value FROM page_samples
    WHERE regexp_full_match(series, '{GAUGE_PATTERN}')
    QUALIFY row_number() OVER (PARTITION BY instance_name, series, ts ORDER BY scrape_id DESC, line_no DESC) = 1),
gauge_ticks AS (
    SELECT instance_name, series,
           unnest(generate_series((min(us) + {TICK_US - 1}) // {TICK_US}, max(us) // {TICK_US})) * {TICK_US} AS tick
    FROM gauges GROUP BY instance_name, series),
grid AS (
    SELECT t.*, g.value, g.ts AS sampled_at
    FROM gauge_ticks t ASOF JOIN gauges g
      ON t.instance_name = g.instance_name AND t.series = g.series AND t.tick >= g.us)
"""

GAUGE_EPISODES = f"""{PAGE_SAMPLES},
tested AS (
    SELECT instance_name, series, tick, 'low_accuracy' AS rule_name, 600000000 AS hold, value, value < 0.8 AS breached
    FROM grid WHERE series = 'model_accuracy'
    UNION ALL
    SELECT t.instance_name, t.series, tick, 'data_drift', 900000000, max(g.value), max(g.value) > 0.2
    FROM gauge_ticks t LEFT JOIN gauges g
      ON t.instance_name = g.instance_name AND t.series = g.series AND g.us <= tick AND g.us > tick - 1800000000
    WHERE regexp_full_match(t.series, 'feature_drift_statistic.feature="[^"]+".') GROUP BY ALL),
episodes AS (
    SELECT instance_name, series, rule_name, hold, min(tick) AS first_true, max(tick) AS last_true
    FROM (SELECT *, tick - {TICK_US} * row_number() OVER (PARTITION BY instance_name, series ORDER BY tick) AS run
          FROM tested WHERE breached)
    GROUP BY instance_name, series, rule_name, hold, run)
"""

REQUEST_WINDOWS = f"""
in_window AS (
    SELECT (epoch_us(ts) // {TICK_US} + ahead) * {TICK_US} AS tick, ahead, error_type,
           if(error_type IS NULL AND isfinite(latency_s), latency_s, NULL) AS latency
    FROM (SELECT *, unnest(range(1, 21)) AS ahead FROM (SELECT DISTINCT * FROM request_log))),
tallied AS (
    SELECT tick, count(*) FILTER (error_type IS NULL) AS successes, count(error_type) AS errors,
           count(*) FILTER (error_type IS NULL AND ahead <= 4) AS recent, count(latency) AS timed,
           count(*) FILTER (latency > 0.5) AS slow, list(latency) AS latencies, {LATENCY_BOUNDS_SQL} AS bounds
    FROM in_window GROUP BY tick),
bucketed AS (SELECT *, [len([x FOR x IN latencies IF x <= bound]) FOR bound IN bounds] AS counts FROM tallied),
located AS (SELECT *, list_position([20 * n >= 19 * timed FOR n IN counts], true) AS hit FROM bucketed),
windows AS (
    SELECT *, if(successes = 0, 'inf'::DOUBLE, errors / successes) AS error_ratio,
           CASE WHEN timed = 0 THEN NULL WHEN hit IS NULL THEN 10
                ELSE coalesce(bounds[hit - 1], 0) + (bounds[hit] - coalesce(bounds[hit - 1], 0))
                     * (0.95 * timed - coalesce(counts[hit - 1], 0)) / (counts[hit] - coalesce(counts[hit - 1], 0))
           END AS p95_s
    FROM located)
"""

# DuckDB's JSON parser accepts NaN and trailing commas and keeps the first of any duplicate keys,
# so the queries on request bodies are only valid for bodies that contain none of these.
REQUESTS_CTE = """
requests AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS request
    FROM (SELECT DISTINCT * FROM api_payloads))
"""
JSON_NUMERIC_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def json_number_or_boolean(json_expr: str) -> str:
    type_expr = f"json_type({json_expr})"
    text_expr = f"({json_expr})::VARCHAR"
    return finite_or_null(
        f"CASE WHEN {type_expr} IN {JSON_NUMERIC_TYPES} THEN try_cast({text_expr} AS DOUBLE)"
        f" WHEN {type_expr} = 'BOOLEAN' THEN ({text_expr} = 'true')::INT END"
    )
