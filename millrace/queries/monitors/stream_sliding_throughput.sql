WITH copies AS (
    SELECT *, coalesce(octet_length(value_bytes), 0) AS size, unnest(range(5)) AS back FROM log
)
SELECT topic, date_trunc('minute', sent_at) - to_minutes(back) AS window_start,
    count(*) AS n_records, sum(size)::BIGINT AS n_bytes, max(size) AS max_bytes
FROM copies
GROUP BY ALL
