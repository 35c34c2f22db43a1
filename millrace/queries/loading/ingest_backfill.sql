SELECT message_id, record_name, record_event, record_ts, '2024-02-01 10:07:05.123' AS load_ts
FROM parsed_deliveries
