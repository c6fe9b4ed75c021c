"""DuckDB reference queries for the jobs that can be expressed in SQL. Tests compare job output against them."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY normal ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY normal) AS group_size,
    keep_id = doc_id AS kept,
    sha256(normal) AS text_sha256
FROM normalised
"""
