"""DuckDB SQL equivalents of the ``sampling`` queries that involve no randomness."""

BALANCED_CLASS_WEIGHTS = """
SELECT row_id, churn,
       count(*) OVER () / (count(DISTINCT churn) OVER () * count(*) OVER (PARTITION BY churn)) AS weight
FROM feature_baseline WHERE churn IS NOT NULL
"""
