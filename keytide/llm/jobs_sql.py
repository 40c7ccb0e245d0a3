"""DuckDB queries over ``documents`` and ``benchmark`` for the jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

DUPLICATE_GROUPS = f"""
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')) AS digest
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, digest AS text_sha256
FROM digests WINDOW same AS (PARTITION BY digest)"""

CONTAINED_ITEMS = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS s
    FROM words),
items AS (
    SELECT id AS item_id, s, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
pairs AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (s) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING count(*) * 5 >= size * 4)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       coalesce(max(containment), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN pairs USING (doc_id) GROUP BY doc_id"""
