SELECT topic, partition_no, log_offset, sent_at,
    max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS high_mark
FROM log
QUALIFY sent_at < high_mark - INTERVAL 10 MINUTES
