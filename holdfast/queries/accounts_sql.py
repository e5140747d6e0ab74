"""DuckDB SQL reference queries for the ``accounts`` jobs that do not require sequential replay."""

from holdfast.queries.shared_sql import EMAIL_PATTERN, expand_template

_FIELDS = ("username", "email", "phone", "user_role")
_IS_SUPPLIED = "coalesce(list_contains(supplied, '$'), false)"

_OWNED_BY_ANOTHER = f"""({_IS_SUPPLIED} AND $ IS NOT NULL AND account_id <> coalesce(
    (SELECT min(account_id) FROM accounts a WHERE a.$ = p.$),
    (SELECT first(account_id ORDER BY ts, change_id) FROM remaining r
     WHERE r.$ = p.$ AND list_contains(r.supplied, '$'))))"""
_LATEST_VALUE = f"coalesce(last([p.$] ORDER BY ts, change_id) FILTER (is_accepted AND {_IS_SUPPLIED}), [any_value(a.$)])[1] AS $"

PATCH_ACCOUNTS = f"""
WITH patches AS (SELECT DISTINCT * FROM account_changes WHERE change_type = 'patch'),
remaining AS (
    SELECT * FROM patches SEMI JOIN accounts USING (account_id)
    WHERE NOT ({expand_template(f"{_IS_SUPPLIED} AND $ IS NULL", ["username", "phone", "user_role"], " OR ")})),
accepted AS (SELECT change_id FROM remaining p WHERE NOT ({expand_template(_OWNED_BY_ANOTHER, ["email", "phone"], " OR ")})),
judged AS (SELECT *, change_id IN (FROM accepted) AS is_accepted FROM patches)
SELECT account_id, {expand_template(_LATEST_VALUE, _FIELDS)},
       count(*) FILTER (is_accepted) AS applied, count(*) FILTER (NOT is_accepted) AS rejected
FROM accounts a LEFT JOIN judged p USING (account_id) GROUP BY account_id
"""

DELETE_ACCOUNTS = """
SELECT account_id,
       CASE WHEN a.account_id IS NULL THEN 'not_found' WHEN n IS NULL THEN 'kept' ELSE 'deleted' END AS outcome,
       coalesce(n, 0) AS requests, requests - (outcome = 'deleted')::INT AS failed_requests
FROM accounts a
FULL JOIN (SELECT account_id, count(DISTINCT change_id) AS n
           FROM account_changes WHERE change_type = 'delete' GROUP BY 1)
USING (account_id)
"""

LOOKUP_ACCOUNTS = """
SELECT 'id' AS matched_by, * FROM accounts WHERE account_id IN (SELECT account_id FROM account_changes)
UNION ALL SELECT 'email', * FROM accounts WHERE email IN (SELECT email FROM account_changes)
"""

_INVALID_FIELD = (
    f"if((change_type = 'insert' OR {_IS_SUPPLIED}) AND $_fits IS NOT TRUE, '$', NULL)"
)

VALIDATE_ACCOUNT_CONTACTS = f"""
WITH checked AS (
    SELECT DISTINCT *, length(username) BETWEEN 1 AND 50 AS username_fits,
           if(email IS NULL, change_type = 'patch',
              length(email) <= 30 AND regexp_full_match(email, '{EMAIL_PATTERN}')) AS email_fits,
           regexp_full_match(phone, '[+]?[1-9][0-9]{{7,14}}') AS phone_fits,
           user_role IN ('admin', 'manager', 'supervisor', 'guest') AS user_role_fits
    FROM account_changes WHERE change_type IN ('insert', 'patch'))
SELECT change_id, len(bad_fields) = 0 AS is_valid, bad_fields
FROM (SELECT change_id, [f FOR f IN [{expand_template(_INVALID_FIELD, _FIELDS)}] IF f IS NOT NULL] AS bad_fields FROM checked)
"""

ACCOUNTS_SQL_ROUND_TRIP = "SELECT * FROM accounts"
