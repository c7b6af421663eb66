"""Reference implementations of corpus jobs in DuckDB SQL, used by tests to verify job output."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(node) AS component_id,
       doc_id = min(node) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""
