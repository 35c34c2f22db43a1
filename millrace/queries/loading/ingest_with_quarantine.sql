SELECT message_id,
    CASE WHEN coalesce(octet_length(record_data), 0) = 0 THEN 'empty'
        WHEN try(decode(record_data)) IS NULL THEN 'not_utf8'
        WHEN NOT is_readable THEN 'unreadable'
        WHEN NOT is_complete THEN 'incomplete'
        ELSE 'loaded' END AS outcome,
    if(outcome = 'loaded', record_name, NULL) AS record_name,
    if(outcome = 'loaded', record_event, NULL) AS record_event,
    if(outcome = 'loaded', record_ts, NULL) AS record_ts,
    if(outcome = 'loaded', NULL, hex(record_data)) AS data_hex
FROM parsed_deliveries
