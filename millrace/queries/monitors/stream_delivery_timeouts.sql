SELECT topic, partition_no, log_offset, sent_at
FROM active_log LEFT JOIN deliveries USING (topic, partition_no, log_offset)
GROUP BY ALL
HAVING bool_or(published_at BETWEEN sent_at - INTERVAL 1 MINUTE AND sent_at + INTERVAL 5 MINUTES)
    IS NOT TRUE
