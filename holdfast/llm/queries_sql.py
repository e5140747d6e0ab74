"""Brute-force DuckDB reference queries for the corpus jobs, run against a view named ``documents``."""

_COMPONENTS_SQL_TEMPLATE = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[start:start + 3], ' ') FOR start IN range(1, greatest(len(words) - 2, 2))])
               AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= {percent} * (a.size + b.size - common)),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, size AS n_shingles, min(node) AS component_id, min(node) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

NEAR_DUPLICATE_GROUPS = _COMPONENTS_SQL_TEMPLATE.format(percent=80)

JACCARD_COMPONENTS = f"SELECT doc_id, n_shingles, component_id FROM ({_COMPONENTS_SQL_TEMPLATE.format(percent=85)})"
