SELECT unnest(['csv', 'json']) AS file_format, message_name AS record_name,
    event_id AS record_event, ingestion_ts AS record_ts, '2024-02-01 10:07:05.123' AS load_ts
FROM staged_messages
