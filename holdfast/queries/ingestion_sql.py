"""DuckDB SQL reference queries for ``ingestion``."""

from holdfast.queries.shared_sql import (
    DECIMAL_PATTERN,
    EMAIL_PATTERN,
    PAGE_SAMPLES,
    REQUESTS_CTE,
    WHITESPACE_CHARS,
    parse_decimal,
    expand_template,
    finite_or_null,
    json_number_or_boolean,
)
from holdfast.telecom import CATEGORY_COLUMNS, FEATURE_TYPES, FEATURES

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_EXPORT_FIELDS = (
    *("customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure"),
    *CATEGORY_COLUMNS[3:],
    *("monthly_charges", "total_charges", "churn"),
)


def _parse_export_field(name: str, text_expr: str) -> str:
    if name in ("senior_citizen", "tenure"):
        return rf"if(regexp_full_match({text_expr}, ' *[+-]?\d+ *'), try_cast(trim({text_expr}) AS INT), NULL)"
    if name.endswith("_charges"):
        return parse_decimal(text_expr)
    return f"if({text_expr} IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, {text_expr})"


_TYPED_FIELDS = [
    f"{_parse_export_field(name, f'fields[{i}]')} AS {name}"
    for i, name in enumerate(_EXPORT_FIELDS, 1)
]

INGEST_BILLING_EXPORT = f"""
WITH split AS (
    SELECT line_id, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                     FOR f IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD}', 1)] AS fields
    FROM export_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> '' AND regexp_full_match(',' || line_text, '(?:,{_CSV_FIELD})+'))
SELECT line_id, {", ".join(_TYPED_FIELDS)}
FROM split WHERE len(fields) <= 21
"""

EXPLODE_PREDICT_PAYLOADS = f"""
WITH {REQUESTS_CTE},
batches AS (
    SELECT payload_id, ts, json_extract(request, '$.instances[*]') AS instances,
           if(json_type(request -> 'label_key') = 'VARCHAR', nullif(request ->> 'label_key', ''), NULL) AS label_key
    FROM requests WHERE endpoint = '/predict' AND json_type(request -> 'instances') = 'ARRAY'),
records AS (
    SELECT payload_id, ts, label_key, unnest(instances) AS item, generate_subscripts(instances, 1) - 1 AS place
    FROM batches WHERE len([i FOR i IN instances IF coalesce(json_type(i), '') <> 'OBJECT']) = 0)
SELECT payload_id, place::INT AS position, ts, {expand_template(json_number_or_boolean("item -> '$'") + " AS $", FEATURES)},
       {json_number_or_boolean("json_extract(item, '/' || label_key)")} AS true_label
FROM records
"""


def _coerce_field(name: str, data_type: str) -> str:
    number_expr = json_number_or_boolean(f"request -> '{name}'")
    text_expr = (
        f"if(json_type(request -> '{name}') = 'VARCHAR', request ->> '{name}', NULL)"
    )
    coerced_expr = f"coalesce({number_expr}, {parse_decimal(text_expr)})"
    if data_type == "double":
        return coerced_expr
    if data_type == "int":
        return f"if({coerced_expr} = floor({coerced_expr}), try_cast({coerced_expr} AS INT), NULL)"
    return f"""CASE WHEN {number_expr} = 1 OR lower({text_expr}) IN ('1', 'on', 't', 'true', 'y', 'yes') THEN true
                    WHEN {number_expr} = 0 OR lower({text_expr}) IN ('0', 'off', 'f', 'false', 'n', 'no') THEN false END"""


VALIDATE_SINGLE_RECORDS = f"""
WITH {REQUESTS_CTE},
coerced AS (
    SELECT payload_id, request, {", ".join(f"{_coerce_field(name, data_type)} AS {name}" for name, data_type in FEATURE_TYPES.items())}
    FROM requests WHERE endpoint = '/survey/submit'),
judged AS (
    SELECT *, if(request IS NULL, ['body'],
                 [f FOR f IN [{expand_template("if($ IS NULL, '$', NULL)", FEATURES)}] IF f IS NOT NULL]) AS bad_fields
    FROM coerced)
SELECT payload_id, len(bad_fields) = 0 AS is_valid, bad_fields, {", ".join(FEATURES)} FROM judged
"""

_PARSED_AMOUNT = (
    finite_or_null(
        f"try_cast(regexp_extract($, '^[{WHITESPACE_CHARS}]*({DECIMAL_PATTERN})', 1) AS DOUBLE)"
    )
    + " AS $"
)

FORM_TO_FEATURES = f"""
WITH mapped AS (
    SELECT DISTINCT submission_id, full_name, email, {finite_or_null("tenure")} AS tenure,
           coalesce(internet_service = 'Fiber optic', false) AS internet_service_fiber_optic,
           coalesce(contract = 'Two year', false) AS contract_two_year,
           coalesce(payment_method = 'Electronic check', false) AS payment_method_electronic_check,
           {expand_template("coalesce($, false)::INT AS $", ["no_internet_service", "paperless_billing"])},
           {expand_template(_PARSED_AMOUNT, ["total_charges", "monthly_charges"])}
    FROM survey_forms)
SELECT submission_id,
       CASE WHEN coalesce(full_name, '') = '' OR coalesce(email, '') = '' THEN 'missing_contact'
            WHEN NOT regexp_full_match(email, '{EMAIL_PATTERN}') THEN 'bad_email'
            WHEN tenure IS NULL OR total_charges IS NULL OR monthly_charges IS NULL THEN 'bad_number'
            ELSE 'accepted' END AS status,
       {", ".join(FEATURES)}
FROM mapped
"""

PARSE_REQUEST_COUNTERS = f"""
WITH {PAGE_SAMPLES}
SELECT scrape_id, line_no, instance_name, ts, handler, method, status, value AS request_count FROM counters
"""
