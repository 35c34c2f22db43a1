SELECT message_id,
    strftime(time_bucket(INTERVAL 10 SECONDS, published_at) + INTERVAL 10 SECONDS,
        '%Y-%m-%d %H:%M:%S.%g') AS load_ts
FROM deliveries
