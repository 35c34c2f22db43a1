SELECT * FROM warehouse_rows
UNION ALL
SELECT message_name, event_id, ingestion_ts, '2024-02-01 10:07:05.123' FROM staged_messages
