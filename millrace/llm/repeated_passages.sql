-- Texts are cut into overlapping parts first, as finding a place in a long one is slow.
WITH parts AS (
    SELECT doc_id, part, substr(digits, 2 * part + 1, 2 * 199) AS digits
    FROM (
        SELECT doc_id, hex(text) AS digits, unnest(range(0, strlen(text), 100)) AS part
        FROM documents
    )
),
suffixes AS (
    SELECT doc_id, part + step AS start, unhex(substr(digits, 2 * step + 1, 200)) AS head
    FROM (SELECT *, unnest(range(least(100, strlen(digits) // 2))) AS step FROM parts)
),
repeats AS (
    SELECT doc_id, start, hex(head[:1]) AS byte, octet_length(head) = 100
        AND row_number() OVER (PARTITION BY head ORDER BY doc_id, start) > 1 AS is_repeat
    FROM suffixes
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (in_text ROWS 99 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (in_text ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
            AS follows_removed
    FROM repeats
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY start)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY start) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
