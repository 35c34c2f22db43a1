WITH RECURSIVE visited AS (
    SELECT DISTINCT doc, '$' AS json_path, doc::JSON AS node FROM payloads WHERE is_readable
    UNION ALL
    SELECT doc, json_path || if(key IS NULL, '[]', '.' || key), child
    FROM (
        SELECT doc, json_path, keys, unnest(keys) AS key, unnest(children) AS child,
            generate_subscripts(children, 1) AS place
        FROM (
            SELECT *, json_keys(node) AS keys,
                json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
            FROM visited
        )
    )
    WHERE key IS NULL OR NOT list_contains(keys[place + 1:], key)
)
SELECT topic, json_path,
    CASE coalesce(json_type(node), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(DISTINCT (partition_no, log_offset)) AS n_records,
    min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM parsed_log JOIN visited USING (doc)
WHERE json_path <> '$'
GROUP BY ALL
