SELECT time_bucket(INTERVAL 10 SECONDS, published_at) AS batch_start, count(*) AS n_records
FROM deliveries
GROUP BY ALL
