"""DuckDB SQL reference queries for ``monitoring``, evaluated at every tick."""

from holdfast.queries.shared_sql import (
    GAUGE_EPISODES,
    PAGE_SAMPLES,
    REQUEST_WINDOWS,
    TICK_US,
    UTC_TIME,
)

SERVING_DASHBOARD = f"""
WITH {REQUEST_WINDOWS}
SELECT make_timestamp(tick) AS tick, successes, errors, 100 * error_ratio AS error_percent,
       recent / 60 AS throughput, p95_s
FROM windows
"""

REQUEST_ALERTS = f"""
WITH {REQUEST_WINDOWS},
breaches AS (
    SELECT 'high_latency' AS rule_name, 'warning' AS severity, 300000000 AS hold, tick
    FROM windows WHERE 20 * slow > timed
    UNION ALL SELECT 'high_error_rate', 'critical', 600000000, tick FROM windows WHERE 20 * errors > successes)
SELECT rule_name, make_timestamp(min(tick)) AS pending_since, severity,
       if(min(tick) + hold <= max(tick), make_timestamp(min(tick) + hold), NULL) AS firing_since,
       make_timestamp(max(tick) + {TICK_US}) AS resolved_at
FROM (SELECT *, tick - {TICK_US} * row_number() OVER (PARTITION BY rule_name ORDER BY tick) AS run FROM breaches)
GROUP BY rule_name, severity, hold, run
"""

GAUGE_ALERTS = f"""
WITH {GAUGE_EPISODES}
SELECT instance_name, series, make_timestamp(first_true) AS pending_since, rule_name, 'warning' AS severity,
       if(first_true + hold <= last_true, make_timestamp(first_true + hold), NULL) AS firing_since,
       make_timestamp(last_true) AS last_true
FROM episodes
"""

ROLLING_MAX_DRIFT = f"""
WITH {PAGE_SAMPLES}
SELECT instance_name, split_part(series, '"', 2) AS feature, ts, value AS drift,
       max(value) OVER (PARTITION BY instance_name, series ORDER BY us RANGE 1799999999 PRECEDING) AS max_drift
FROM gauges WHERE regexp_full_match(series, 'feature_drift_statistic.feature="[^"]+".')
"""

GAUGE_GRID = (
    f"WITH {PAGE_SAMPLES} SELECT * REPLACE (make_timestamp(tick) AS tick) FROM grid"
)

SCRAPE_OVERVIEW = f"""
WITH {PAGE_SAMPLES},
memory AS (
    SELECT scrape_id, arg_min(value, line_no) AS used FROM page_samples
    WHERE series = 'process_resident_memory_bytes' GROUP BY 1),
answers AS (
    SELECT scrape_id, sum(value) FILTER (status = '2xx') AS good, sum(value) FILTER (status = '4xx') AS bad
    FROM counters GROUP BY 1)
SELECT scrape_id, instance_name, ts, coalesce(good, 0) AS successful, coalesce(bad, 0) AS client_errors,
       successful + client_errors AS total, if(total > 0, round(100 * successful / total, 1), 0) AS success_percent,
       round(coalesce(used, 0) / 1048576, 1) AS memory_mib,
       round(100 * coalesce(used, 0) / 2622000000, 1) AS memory_percent
FROM (SELECT DISTINCT * FROM metric_scrapes) LEFT JOIN memory USING (scrape_id) LEFT JOIN answers USING (scrape_id)
"""

ENDPOINT_STATS = f"""
WITH {PAGE_SAMPLES},
latest AS (
    SELECT * FROM counters
    QUALIFY rank() OVER (PARTITION BY instance_name ORDER BY ts DESC, scrape_id DESC) = 1
        AND line_no = max(line_no) OVER (PARTITION BY scrape_id, series))
SELECT *, row_number() OVER (ORDER BY total DESC, handler, method)::INT AS position
FROM (SELECT handler, method, sum(if(status = '2xx', value, 0)) AS successes,
             sum(if(status = '4xx', value, 0)) AS errors,
             successes + errors AS total
      FROM latest GROUP BY 1, 2)
"""

COUNTER_INCREASES = f"""
WITH {PAGE_SAMPLES},
settled AS (
    SELECT * FROM counters
    QUALIFY row_number() OVER (PARTITION BY instance_name, series, ts ORDER BY scrape_id DESC, line_no DESC) = 1)
SELECT date_trunc('hour', {UTC_TIME}) AS hour_start, handler, method, status,
       sum(CASE WHEN step < 0 THEN value ELSE coalesce(step, 0) END) AS increase,
       count(*) FILTER (step < 0) AS resets, increase / 3600 AS per_second
FROM (SELECT *, value - lag(value) OVER (PARTITION BY instance_name, series ORDER BY ts) AS step FROM settled)
GROUP BY 1, 2, 3, 4
"""
