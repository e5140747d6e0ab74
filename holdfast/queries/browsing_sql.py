"""DuckDB SQL reference queries for the ``browsing`` jobs with their default arguments."""

BROWSE_PRODUCTION = """
SELECT row_id,
       row_number() OVER (ORDER BY if(isnan(monthly_charges), NULL, monthly_charges) DESC NULLS LAST,
                                   recency) AS position,
       recency, ts, tenure, monthly_charges, total_rows
FROM (SELECT *, row_number() OVER (ORDER BY ts DESC, row_id DESC) AS recency, count(*) OVER () AS total_rows
      FROM production_records)
WHERE NOT contract_two_year AND churn = 1
"""

SEARCH_FORMS = """
SELECT DISTINCT term_no, submission_id
FROM survey_forms
JOIN (VALUES (1, 'réseau'), (2, '"contract":"two'), (3, 'message":null'), (4, '50%'), (5, '')) terms(term_no, term)
  ON contains(lower(json_object('full_name', full_name, 'email', email, 'internet_service', internet_service,
                                'contract', contract, 'payment_method', payment_method, 'message', message)), term)
"""

# English has no locale-specific collation rules, so it uses the Unicode root collation.
SORT_FORMS_BY_NAME = """
SELECT *, row_number() OVER (ORDER BY full_name COLLATE en ASC NULLS LAST, submission_id) AS position_asc,
       row_number() OVER (ORDER BY full_name COLLATE en DESC NULLS LAST, submission_id) AS position_desc
FROM (SELECT DISTINCT submission_id, full_name FROM survey_forms)
"""
