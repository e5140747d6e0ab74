"""DuckDB SQL batch queries that compute the final results of the ``streams`` jobs."""

from holdfast.queries.drift_sql import REQUEST_DRIFT
from holdfast.queries.monitoring_sql import REQUEST_ALERTS
from holdfast.queries.shared_sql import (
    LATENCY_BOUNDS_SQL,
    GAUGE_EPISODES,
    PAGE_SAMPLES,
    REQUEST_WINDOWS,
    TICK_US,
    UTC_TIME,
)

REQUEST_COUNTERS_STREAM = """
SELECT model_version, if(error_type IS NULL, 'requests', 'errors') AS metric, coalesce(error_type, '') AS error_type,
       count(DISTINCT request_id) AS total
FROM request_log GROUP BY 1, 2, 3
"""

LATENCY_HISTOGRAM_STREAM = f"""
SELECT model_version, upper_bound, count(*) FILTER (latency_s <= upper_bound) AS bucket_count,
       count(*) AS request_count, sum(latency_s) AS latency_sum
FROM (SELECT *, unnest({LATENCY_BOUNDS_SQL} || ['inf'::DOUBLE]) AS upper_bound FROM (SELECT DISTINCT * FROM request_log))
WHERE error_type IS NULL AND isfinite(latency_s) GROUP BY ALL
"""

THROUGHPUT_STREAM = f"""
WITH {REQUEST_WINDOWS}
SELECT make_timestamp(tick) AS window_end, recent AS successes, recent / 60 AS per_second FROM windows WHERE recent > 0
"""

LATENCY_P95_STREAM = f"""
WITH {REQUEST_WINDOWS}
SELECT make_timestamp(tick) AS window_end, timed AS request_count, p95_s FROM windows WHERE timed > 0
"""

ERROR_ALERT_STREAM = f"""
WITH {REQUEST_WINDOWS},
active AS (
    SELECT tick, min(tick) OVER (PARTITION BY run) AS since
    FROM (SELECT tick, tick - {TICK_US} * row_number() OVER (ORDER BY tick) AS run
          FROM windows WHERE 20 * errors > successes))
SELECT make_timestamp(tick) AS tick, successes, errors, error_ratio,
       CASE WHEN since IS NULL THEN 'inactive' WHEN tick - since >= 600000000 THEN 'firing' ELSE 'pending' END AS state,
       make_timestamp(since) AS active_since
FROM windows LEFT JOIN active USING (tick)
"""

ALERT_NOTICES_STREAM = f"""
WITH fired AS (SELECT * FROM ({REQUEST_ALERTS}) WHERE firing_since IS NOT NULL)
SELECT firing_since AS ts, rule_name, severity, 'firing' AS notice FROM fired
UNION ALL SELECT resolved_at, rule_name, severity, 'resolved' FROM fired
"""

LATE_REQUEST_BACKFILL = f"""
SELECT date_trunc('minute', {UTC_TIME}) AS minute_start, model_version,
       count(*) FILTER (NOT late AND error_type IS NULL) AS live_successes,
       count(error_type) FILTER (NOT late) AS live_errors,
       count(*) FILTER (error_type IS NULL) AS successes, count(error_type) AS errors, bool_or(late) AS corrected
FROM (SELECT DISTINCT *, epoch_us(logged_at) - epoch_us(ts) > 600000000 AS late FROM request_log) GROUP BY 1, 2
"""

PREDICTION_COUNTS_STREAM = """
SELECT model_version, if(prediction = 1, 'churn', 'no_churn') AS outcome, count(DISTINCT row_id) AS total
FROM scored_log GROUP BY 1, 2
"""

ONLINE_ACCURACY_STREAM = f"""
WITH hours AS (
    SELECT date_trunc('hour', {UTC_TIME}) AS hour_start, count(*) AS hour_rows,
           count(*) FILTER (prediction = true_label) AS hour_correct
    FROM (SELECT DISTINCT * FROM scored_log)
    WHERE request_id IN (SELECT request_id FROM scored_log WHERE true_label IS NOT NULL) GROUP BY 1)
SELECT *, (sum(hour_rows) OVER w)::BIGINT AS total_rows, (sum(hour_correct) OVER w)::BIGINT AS total_correct,
       total_correct / total_rows AS accuracy
FROM hours WINDOW w AS (ORDER BY hour_start)
"""

REQUEST_DRIFT_STREAM = REQUEST_DRIFT

LATEST_GAUGES_STREAM = f"""
WITH {PAGE_SAMPLES}
SELECT instance_name, series, arg_max(value, us) AS value, max(ts) AS sampled_at FROM gauges GROUP BY ALL
"""

GAUGE_ALERTS_STREAM = f"""
WITH {GAUGE_EPISODES},
final AS (SELECT * FROM tested QUALIFY tick = max(tick) OVER (PARTITION BY instance_name, series)),
summed AS (
    SELECT f.*, max(first_true) FILTER (last_true = tick) AS since,
           count(*) FILTER (first_true + f.hold <= last_true) AS times_fired
    FROM final f LEFT JOIN episodes USING (instance_name, series) GROUP BY ALL)
SELECT instance_name, series, rule_name, make_timestamp(tick) AS last_tick, value,
       CASE WHEN since IS NULL THEN 'inactive' WHEN tick - since >= hold THEN 'firing' ELSE 'pending' END AS state,
       make_timestamp(since) AS active_since, times_fired
FROM summed
"""
