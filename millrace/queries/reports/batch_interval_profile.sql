SELECT interval_seconds, count(*) AS n_batches, avg(n_records) AS mean_records,
    max(n_records) AS max_records, max(n_bytes)::BIGINT AS max_bytes
FROM (
    SELECT interval_seconds, count(*) AS n_records,
        sum(coalesce(octet_length(record_data), 0)) AS n_bytes
    FROM (SELECT *, unnest([10, 60, 300, 3600]) AS interval_seconds FROM deliveries)
    WHERE published_at IS NOT NULL
    GROUP BY interval_seconds, time_bucket(to_seconds(interval_seconds), published_at)
)
GROUP BY ALL
