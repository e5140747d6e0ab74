"""DuckDB SQL equivalents of the ``quality`` queries."""

from holdfast.queries.drift_sql import COLUMN_DRIFT_DISTANCES, COLUMN_DRIFT_TESTS
from holdfast.queries.shared_sql import WEEK_START, parse_decimal, expand_template
from holdfast.telecom import CONTINUOUS_FEATURES, FEATURES, LABEL

_COMPARED_COLUMNS = ", ".join((*FEATURES, LABEL))
_ROW_MISSING_COUNT = expand_template(
    "(NOT coalesce(isfinite($::DOUBLE), false))::INT", (*FEATURES, LABEL), " + "
)


def _unpivot_query(*tables: str) -> str:
    """Build a query that unpivots non-key columns to ``text`` (value) and ``kind`` (type, null for an empty table)."""
    table_template = """
    SELECT '$' AS table_name, column_name, cell.text, cell.kind
    FROM (UNPIVOT (SELECT {'text': COLUMNS(* EXCLUDE row_id)::VARCHAR,
                           'kind': typeof(COLUMNS(* EXCLUDE row_id))} FROM $)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)"""
    return f"""
    SELECT * FROM (SELECT table_name, column_name FROM information_schema.columns
                   WHERE table_name IN {tables} AND column_name <> 'row_id')
    LEFT JOIN ({expand_template(table_template, tables, " UNION ALL ")}) USING (table_name, column_name)"""


def _missing_by_column_query(*tables: str) -> str:
    return f"""
    SELECT table_name, column_name, count(kind) FILTER (text IS NULL) AS null_cells,
           count(*) FILTER (kind = 'DOUBLE' AND NOT isfinite(try_cast(text AS DOUBLE))) AS nonfinite_cells,
           count(*) FILTER (text = '') AS empty_cells, null_cells + nonfinite_cells + empty_cells AS missing_cells,
           missing_cells / nullif(count(kind), 0) AS missing_share, nullif(count(kind), 0) AS size
    FROM ({_unpivot_query(*tables)}) GROUP BY 1, 2"""


MISSING_VALUES = f"SELECT * EXCLUDE (size) FROM ({_missing_by_column_query('subscribers', 'production_records')})"

_REPORTED_TABLES = ("production_records", "feature_baseline", "subscribers")

QUALITY_REPORT = f"""
SELECT table_name, if(count(size) > 0, 'completed', 'skipped') AS status,
       if(count(size) > 0, NULL, 'dataframe is empty') AS reason, max(size) AS num_rows,
       nullif(count(size), 0)::INT AS num_columns, (sum(missing_cells) FILTER (size > 0))::BIGINT AS missing_cells,
       avg(missing_share) AS missing_share
FROM (SELECT unnest({list(_REPORTED_TABLES)}) AS table_name) LEFT JOIN ({_missing_by_column_query(*_REPORTED_TABLES)}) USING (table_name)
GROUP BY 1
"""

COLUMN_PROFILE = f"""
WITH readings AS (
    SELECT table_name, column_name, kind, {parse_decimal("text")} AS value,
           text IS NULL OR if(kind = 'VARCHAR', trim(text, ' ') = '', isnan(try_cast(text AS DOUBLE))) AS is_missing
    FROM ({_unpivot_query("subscribers", "production_records")}) WHERE column_name IN {CONTINUOUS_FEATURES}),
profiles AS (
    SELECT table_name, column_name, count(kind) FILTER (is_missing) AS missing,
           count(*) FILTER (NOT is_missing AND value IS NULL) AS invalid, count(value) AS valid,
           min(value) AS min_value, max(value) AS max_value,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM readings GROUP BY ALL)
SELECT p.*, count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM profiles p JOIN readings USING (table_name, column_name) GROUP BY ALL
"""

DUPLICATE_ROWS = f"""
SELECT min(row_id) AS first_row_id, count(*) AS copies, min(ts) AS first_ts, max(ts) AS last_ts
FROM production_records GROUP BY {_COMPARED_COLUMNS} HAVING count(*) > 1
"""

_OUT_OF_RANGE = """(isfinite(p.$) AND (p.$ < (SELECT min($) FROM feature_baseline WHERE isfinite($::DOUBLE))
                           OR p.$ > (SELECT max($) FROM feature_baseline WHERE isfinite($::DOUBLE))))"""

QUALITY_ALERTS = f"""
WITH weeks AS (
    SELECT {WEEK_START} AS week_start, count(*) AS size, sum({_ROW_MISSING_COUNT})::BIGINT AS missing,
           count(*) - count(DISTINCT ({_COMPARED_COLUMNS})) AS duplicates,
           count(*) FILTER ({expand_template(_OUT_OF_RANGE, CONTINUOUS_FEATURES, " OR ")}) AS out_of_range
    FROM production_records p GROUP BY 1)
SELECT week_start, check_name, affected, size * if(check_name = 'missing', 9, 1) AS checked,
       affected / checked AS share,
       if(share > 0.01, 'warning', NULL) AS severity, if(share > 0.01, 'data_quality', NULL) AS alert_type
FROM (UNPIVOT weeks ON missing, duplicates, out_of_range INTO NAME check_name VALUE affected)
"""

DRIFT_REPORT = f"""
WITH measured AS (
    SELECT 5 AS num_columns,
           if((SELECT count(*) FROM feature_baseline) > 1000,
              (SELECT count(*) FROM ({COLUMN_DRIFT_DISTANCES}) WHERE drifted),
              (SELECT count(*) FROM ({COLUMN_DRIFT_TESTS}) WHERE drifted))::INT AS drifted_columns,
           sum({_ROW_MISSING_COUNT})::BIGINT AS missing_cells, count(*) AS size
    FROM production_records HAVING count(*) > 0)
SELECT if(size IS NULL, 'skipped', 'completed') AS status,
       if(size IS NULL, 'production dataframe is empty', NULL) AS reason,
       num_columns, drifted_columns, drifted_columns / 9 AS drift_share, drift_share >= 0.5 AS drift_detected,
       missing_cells, missing_cells / (9 * size) AS missing_share
FROM (SELECT 1) LEFT JOIN measured ON true
"""

MONITORING_SUMMARY = f"""
SELECT 'current' AS run_name, d.status AS drift_status, drift_share, q.status AS quality_status,
       num_rows, q.missing_cells,
       CASE WHEN drift_detected THEN 'warning' WHEN d.status = 'skipped' THEN 'info' END AS severity,
       CASE WHEN drift_detected THEN 'drift' WHEN d.status = 'skipped' THEN 'data_availability' END AS alert_type,
       if(drift_detected, printf('Data drift detected in %.1f%% of features', 100 * drift_share),
          'Drift analysis skipped: ' || d.reason) AS message
FROM ({DRIFT_REPORT}) d JOIN ({QUALITY_REPORT}) q ON table_name = 'production_records'
UNION ALL
SELECT 'no_data', 'skipped', NULL, 'skipped', NULL, NULL, 'info', 'data_availability',
       'Drift analysis skipped: production data missing'
"""
