SELECT date_trunc('hour', named_at) AS window_start, count(*) AS n_messages,
    coalesce(sum(octet_length(record_data)), 0)::BIGINT AS n_bytes
FROM messages
GROUP BY ALL
