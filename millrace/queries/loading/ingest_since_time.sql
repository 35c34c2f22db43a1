SELECT topic, partition_no, log_offset, record_name, record_event, record_ts
FROM parsed_log
QUALIFY max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY log_offset)
    >= TIMESTAMP '2023-11-01'
