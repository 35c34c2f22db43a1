SELECT topic, partition_no, lag(log_offset) OVER in_order + 1 AS first_missing,
    log_offset - 1 AS last_missing, last_missing - first_missing + 1 AS n_missing,
    lag(sent_at) OVER in_order AS sent_before, sent_at AS sent_after
FROM log
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY log_offset)
QUALIFY n_missing > 0
