SELECT coalesce(record_name, 'null') AS record_name, coalesce(record_event, 'null') AS record_event,
    coalesce(record_ts, 'null') AS record_ts, '2024-02-01 10:07:05.123' AS load_ts
FROM parsed_deliveries
