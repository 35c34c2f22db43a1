WITH counted AS (SELECT *, count(*) AS n FROM deliveries GROUP BY ALL)
SELECT origin_topic, published_at::DATE AS publish_day, sum(n)::BIGINT AS n_deliveries,
    count(*) AS n_messages,
    count(topic || partition_no || log_offset)
        - count(DISTINCT topic || '/' || partition_no || '/' || log_offset) AS n_relay_repeats,
    first(message_id ORDER BY n DESC, message_id) AS worst_message_id, max(n) AS worst_deliveries
FROM counted
GROUP BY ALL
