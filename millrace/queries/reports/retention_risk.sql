SELECT topic, partition_no, count(*) AS n_unread,
    count(*) FILTER (sent_at < TIMESTAMP '2023-11-06' - to_hours(retention_hours)) AS n_expiring,
    min(sent_at) AS oldest_sent_at
FROM log
LEFT JOIN loader_positions USING (topic, partition_no)
LEFT JOIN topic_routes USING (topic)
WHERE next_offset IS NULL OR log_offset >= next_offset
GROUP BY ALL
