SELECT topic, partition_no, log_offset, is_readable, record_name, record_event, record_ts
FROM parsed_log
