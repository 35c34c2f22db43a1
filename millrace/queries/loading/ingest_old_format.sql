SELECT coalesce(record_name, 'null') AS record_name,
    coalesce(record_event, 'null') AS record_event,
    coalesce(record_ts, 'null') AS record_ts,
    coalesce(strftime(time_bucket(INTERVAL 10 SECONDS, published_at) + INTERVAL 10 SECONDS,
        '%Y-%m-%d %H:%M:%S.%-M%-S'), 'null') AS load_ts
FROM parsed_deliveries
