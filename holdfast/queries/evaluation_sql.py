"""DuckDB SQL reference queries for ``evaluation``."""

from holdfast.queries.shared_sql import UTC_TIME, WEEK_START


def _class_metric_ctes(group_key: str) -> str:
    return f"""
labelled AS (SELECT DISTINCT *, {UTC_TIME}::DATE AS score_date FROM scored_log WHERE true_label IS NOT NULL),
classes AS (SELECT {group_key}, true_label AS class FROM labelled UNION SELECT {group_key}, prediction FROM labelled),
tallies AS (
    SELECT {group_key}, class, count(*) FILTER (true_label = class) AS support,
           count(*) FILTER (prediction = class) AS called,
           count(*) FILTER (true_label = class AND prediction = class) AS hits,
           avg((true_label = prediction)::INT) AS accuracy
    FROM classes JOIN labelled USING ({group_key}) GROUP BY ALL),
scores AS (
    SELECT *, if(hits = 0, 0, hits / called) AS p, if(hits = 0, 0, hits / support) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM tallies)"""


CONFUSION_MATRIX = f"""
WITH {_class_metric_ctes("model_version")}
SELECT a.model_version, a.class AS actual, p.class AS predicted, count(row_id) AS row_count
FROM classes a JOIN classes p USING (model_version)
LEFT JOIN labelled l ON l.model_version = a.model_version AND true_label = a.class AND prediction = p.class
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {_class_metric_ctes("model_version")}
SELECT model_version, class::VARCHAR AS entry, p AS class_precision, r AS class_recall, f AS class_f1, support, accuracy
FROM scores
UNION ALL
SELECT model_version, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy) FROM scores GROUP BY 1
UNION ALL
SELECT model_version, 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
       sum(support)::BIGINT, max(accuracy)
FROM scores GROUP BY 1
"""

PERFORMANCE_COMPARISON = f"""
WITH {_class_metric_ctes("score_date")},
daily AS (
    SELECT score_date, sum(support)::BIGINT AS labelled_rows, max(accuracy) AS accuracy,
           weighted_avg(p, support) AS weighted_precision, weighted_avg(f, support) AS weighted_f1
    FROM scores GROUP BY 1)
SELECT *, accuracy - first(accuracy) OVER w AS accuracy_change,
       weighted_precision - first(weighted_precision) OVER w AS precision_change,
       weighted_f1 - first(weighted_f1) OVER w AS f1_change
FROM daily WINDOW w AS (ORDER BY score_date)
"""

VERSION_SCORECARD = """
WITH requests AS (SELECT DISTINCT * FROM request_log),
served AS (
    SELECT r.model_version, prediction, true_label, count(*) OVER (PARTITION BY request_id) AS request_rows
    FROM (SELECT DISTINCT * FROM scored_log) JOIN requests r USING (request_id) WHERE error_type IS NULL),
traffic AS (
    SELECT model_version, count(*) FILTER (error_type IS NULL) AS successes, count(error_type) AS errors,
           avg(latency_s) FILTER (error_type IS NULL AND isfinite(latency_s)) AS mean_latency_s
    FROM requests GROUP BY 1)
SELECT t.*, count(prediction) AS scored_rows, coalesce(max(request_rows), 0) AS largest_request,
       avg((prediction = 1)::INT) AS leaving_share, avg((prediction = true_label)::INT) AS accuracy
FROM traffic t LEFT JOIN served USING (model_version) GROUP BY ALL
"""

ROUTING_OUTCOMES = f"""
SELECT *, records / sum(records) OVER (PARTITION BY week_start) AS traffic_share
FROM (SELECT {WEEK_START} AS week_start, model_used, count(*) AS records,
             avg(latency_s) FILTER (isfinite(latency_s)) AS mean_latency_s, avg((churn = 1)::INT) AS leaving_share
      FROM production_records GROUP BY 1, 2)
"""

ONLINE_ACCURACY = """
WITH requests AS (
    SELECT request_id, max(ts) AS ts, count(*) AS request_rows,
           count(*) FILTER (prediction = true_label) AS request_correct
    FROM (SELECT DISTINCT * FROM scored_log) GROUP BY 1 HAVING count(true_label) > 0)
SELECT *, (sum(request_rows) OVER w)::BIGINT AS total_rows, (sum(request_correct) OVER w)::BIGINT AS total_correct,
       total_correct / total_rows AS accuracy
FROM requests WINDOW w AS (ORDER BY ts, request_id)
"""
