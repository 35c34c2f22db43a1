WITH RECURSIVE stars AS (
    SELECT message_id AS a, min(message_id) OVER (PARTITION BY record_event) AS b
    FROM messages WHERE record_event NOT IN ('', 'null')
    UNION
    SELECT message_id, min(message_id) OVER (PARTITION BY record_name, record_ts)
    FROM messages WHERE record_name IS NOT NULL AND record_ts IS NOT NULL
),
links AS (SELECT a, b FROM stars WHERE a <> b UNION SELECT b, a FROM stars WHERE a <> b),
reached AS (
    SELECT b AS message_id, b AS start_id FROM stars WHERE a <> b
    UNION
    SELECT b, start_id FROM reached JOIN links ON a = message_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT message_id, min(start_id) AS group_id FROM reached GROUP BY ALL)
