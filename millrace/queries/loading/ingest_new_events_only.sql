SELECT * FROM warehouse_rows
UNION ALL
SELECT record_name, record_event, record_ts, '2024-02-01 10:07:05.123'
FROM messages ANTI JOIN warehouse_rows USING (record_event)
WHERE record_event NOT IN ('', 'null')
QUALIFY row_number() OVER (
    PARTITION BY record_event ORDER BY published_at NULLS LAST, message_id
) = 1
