WITH RECURSIVE layers AS (
    SELECT message_id, text, 0 AS depth FROM messages WHERE NOT is_readable
    UNION ALL
    SELECT message_id,
        CASE WHEN starts_with(text, chr(65279)) THEN text[2:]
            WHEN regexp_matches(text, '^\s*"') AND json_valid(text) THEN text ->> '$'
            WHEN text SIMILAR TO '[A-Za-z0-9+/]+={0,2}' THEN try(decode(from_base64(text)))
        END,
        depth + 1
    FROM layers WHERE text IS NOT NULL
),
innermost AS (
    SELECT message_id, arg_max(text, depth) AS text FROM layers GROUP BY message_id
),
bundles AS (
    SELECT message_id,
        CASE WHEN NOT json_valid(text) THEN NULL
            WHEN json_type(text) = 'ARRAY' THEN json_extract(text, '$[*]')
            ELSE [text::JSON] END AS items
    FROM innermost
)
SELECT message_id, (place - 1)::INT AS item_no, item ->> '$.name' AS record_name,
    item ->> '$.eventId' AS record_event, item ->> '$.ingestionTs' AS record_ts
FROM (SELECT message_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM bundles)
WHERE record_name IS NOT NULL AND record_event IS NOT NULL AND record_ts IS NOT NULL
