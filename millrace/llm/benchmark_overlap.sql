WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 10) AS size,
            unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
        FROM split WHERE item_id IS NOT NULL AND len(words) > 0
    )
),
passages AS (
    SELECT doc_id, start, size, string_agg(word, ' ') OVER (PARTITION BY doc_id, size ORDER BY start
        ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS passage
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM split WHERE doc_id IS NOT NULL
    ), (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM passages JOIN windows USING (size, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
