SELECT nullif(record_name, 'null') AS message_name, nullif(record_event, 'null') AS event_id,
    named_at AS event_time, stamped_at AS producer_time, loaded_at, loaded_at::DATE AS load_day
FROM warehouse
