"""DuckDB SQL reference queries for ``features``."""

from holdfast.queries.shared_sql import parse_decimal, expand_template, finite_or_null
from holdfast.telecom import CATEGORY_COLUMNS, FEATURES, FLAG_COLUMNS, ONE_HOT_COLUMNS


def _unpivot_query(table: str, columns, id_columns: str = "") -> str:
    return expand_template(
        f"SELECT {id_columns} '$' AS column_name, $ AS level FROM {table}",
        columns,
        " UNION ALL ",
    )


_FLAG = "CASE WHEN $ IN ('Yes', 'Male') THEN 1 WHEN $ IN ('No', 'Female') THEN 0 END"
_FLAG_OR_CODE = f"""if(bool_or($ NOT IN ('Yes', 'No', 'Male', 'Female')) OVER (),
    dense_rank() OVER (ORDER BY coalesce(({_FLAG})::VARCHAR, $, 'nan')) - 1, {_FLAG})::INT AS $"""
_MONTHLY_CHARGES = "if(isnan(monthly_charges), NULL, monthly_charges)"
_SCALAR_COLUMNS = (
    *(
        "gender",
        "senior_citizen",
        "partner",
        "dependents",
        "tenure",
        "phone_service",
        "paperless_billing",
    ),
    *("monthly_charges", "total_charges"),
)

_ENCODED_CTES = f"""
scalars AS (
    SELECT row_id, senior_citizen, tenure, {expand_template(_FLAG_OR_CODE, FLAG_COLUMNS)}, {_MONTHLY_CHARGES} AS monthly_charges,
           coalesce({parse_decimal("total_charges")}, {_MONTHLY_CHARGES}) AS total_charges, {expand_template(_FLAG, ["churn"])} AS churn
    FROM subscribers),
cells AS ({_unpivot_query("subscribers", ONE_HOT_COLUMNS, "row_id,")}),
indicators AS (
    SELECT column_name, level, column_name || '_' || level AS name
    FROM (SELECT DISTINCT column_name, level FROM cells) QUALIFY level > min(level) OVER (PARTITION BY column_name))
"""

BUILD_ENCODED_TABLE = f"""
WITH {_ENCODED_CTES},
lists AS (SELECT row_id, list(name ORDER BY name) AS names
          FROM cells JOIN indicators USING (column_name, level) GROUP BY 1)
SELECT row_id, {", ".join(_SCALAR_COLUMNS)}, churn, coalesce(names, []) AS indicators
FROM scalars LEFT JOIN lists USING (row_id)
"""

BUILD_FEATURE_TABLE = f"""
WITH {_ENCODED_CTES},
candidates AS (
    {expand_template("SELECT row_id, '$' AS name, $::DOUBLE AS value FROM scalars", _SCALAR_COLUMNS, " UNION ALL ")}
    UNION ALL
    SELECT row_id,
           CASE WHEN contains(name, 'No internet service') OR contains(name, 'internet_service_No')
                THEN 'no_internet_service'
                WHEN name = 'multiple_lines_No phone service' THEN 'no_phone_service' ELSE name END,
           max((c.level IS NOT DISTINCT FROM i.level)::INT)
    FROM cells c JOIN indicators i USING (column_name) GROUP BY 1, 2),
labelled AS (SELECT c.*, churn FROM candidates c JOIN scalars USING (row_id)),
strengths AS (SELECT name, abs(corr(value, churn)) AS strength FROM labelled WHERE isfinite(value) GROUP BY 1),
ranks AS (
    SELECT name, row_number() OVER (ORDER BY round(strength, 12) DESC, name)::INT AS feature_rank
    FROM strengths WHERE isfinite(strength) AND strength > 0.18)
SELECT row_id, replace(trim(name), ' ', '_') AS feature, feature_rank, value, churn
FROM labelled LEFT JOIN ranks USING (name) WHERE feature_rank IS NOT NULL OR NOT EXISTS (FROM ranks)
"""

LABEL_ENCODE_CATEGORIES = f"""
SELECT row_id, {expand_template("(dense_rank() OVER (ORDER BY coalesce($, 'nan')) - 1)::INT AS $", CATEGORY_COLUMNS)}
FROM subscribers
"""

_FORM_CATEGORIES = ("internet_service", "contract", "payment_method")

APPLY_SAVED_ENCODERS = f"""
WITH forms AS (SELECT DISTINCT * FROM survey_forms),
fitted AS (
    SELECT *, level > min(level) OVER (PARTITION BY column_name) AS has_indicator
    FROM (SELECT DISTINCT * FROM ({_unpivot_query("subscribers", _FORM_CATEGORIES)}))),
cells AS ({_unpivot_query("forms", _FORM_CATEGORIES, "submission_id, tenure,")})
SELECT submission_id,
       coalesce(list_sort(list(column_name || '_' || level) FILTER (has_indicator)), []) AS indicators,
       coalesce(list_sort(list(column_name) FILTER (level IS NOT NULL AND has_indicator IS NULL)), []) AS unseen,
       ({finite_or_null("any_value(tenure)")} - (SELECT avg(tenure) FROM subscribers))
           / (SELECT coalesce(nullif(stddev_pop(tenure), 0), 1) FROM subscribers) AS tenure_scaled
FROM cells LEFT JOIN fitted USING (column_name, level) GROUP BY submission_id
"""

_NUMERIC_POINTS = f"SELECT '$' AS feature, {finite_or_null('$')} AS x, y FROM labelled UNION ALL SELECT '$', NULL, NULL"

TARGET_CORRELATION = f"""
WITH labelled AS (SELECT *, (churn = 'Yes')::INT AS y FROM subscribers WHERE churn IN ('Yes', 'No')),
cells AS ({_unpivot_query("labelled", CATEGORY_COLUMNS, "y,")}),
points AS (
    {expand_template(_NUMERIC_POINTS, ["senior_citizen", "tenure", "monthly_charges"], " UNION ALL ")}
    UNION ALL
    SELECT column_name || '=' || l.level, (c.level IS NOT DISTINCT FROM l.level)::INT, y
    FROM cells c JOIN (SELECT DISTINCT column_name, level FROM cells WHERE level IS NOT NULL) l USING (column_name)),
strengths AS (SELECT feature, count(x) AS pairs, {finite_or_null("abs(corr(x, y))")} AS strength FROM points GROUP BY 1)
SELECT *, if(strength IS NULL, NULL, rank() OVER (ORDER BY round(strength, 9) DESC NULLS LAST))::INT AS strength_rank,
       coalesce(strength > 0.18, false) AS selected
FROM strengths
"""

_STANDARDISED = f"""({finite_or_null("$")} - (SELECT avg({finite_or_null("$")}) FROM feature_baseline))
    / (SELECT coalesce(nullif(stddev_pop({finite_or_null("$")}), 0), 1) FROM feature_baseline) AS $"""
_TRAINING_UNION = f"""
    SELECT 'baseline' AS origin, row_id, {", ".join(FEATURES)}, churn FROM feature_baseline
    UNION ALL SELECT 'production', row_id, {", ".join(FEATURES)}, churn FROM production_records"""

STANDARDIZE_FEATURES = f"SELECT origin, row_id, {expand_template(_STANDARDISED, FEATURES)} FROM ({_TRAINING_UNION})"

ALIGN_TRAINING_UNION = f"SELECT * FROM ({_TRAINING_UNION}) WHERE churn IS NOT NULL"

CATEGORY_COUNTS = f"""
WITH cells AS ({_unpivot_query("subscribers", [*CATEGORY_COLUMNS, "churn"])} UNION ALL {_unpivot_query("accounts", ["user_role"])})
SELECT * FROM (SELECT column_name, level, count(*) AS level_rows FROM cells WHERE level IS NOT NULL GROUP BY ALL)
JOIN (SELECT column_name, count(*) AS total_rows, count(*) - count(level) AS null_rows,
             count(DISTINCT level) AS distinct_levels
      FROM cells GROUP BY ALL) USING (column_name)
"""

_SPARSE_COLUMNS = ", ".join(["customer_id", *ONE_HOT_COLUMNS])

ENCODE_SPARSE_VECTORS = f"""
WITH cells AS (
    SELECT row_id, unnest([{_SPARSE_COLUMNS}]) AS level, generate_subscripts([{_SPARSE_COLUMNS}], 1) AS place
    FROM subscribers),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY place, level) - 1)::INT AS at_index
    FROM (SELECT place, level FROM cells WHERE level IS NOT NULL GROUP BY place, level
          QUALIFY level > min(level) OVER (PARTITION BY place)))
SELECT row_id, (SELECT count(*)::INT FROM indicators) AS size,
       coalesce(list(at_index ORDER BY at_index) FILTER (at_index IS NOT NULL), []) AS indices
FROM cells LEFT JOIN indicators USING (place, level) GROUP BY row_id
"""
