SELECT topic, partition_no, log_offset, record_name, record_event, record_ts
FROM parsed_log LEFT JOIN loader_positions USING (topic, partition_no)
WHERE next_offset IS NULL OR log_offset >= next_offset
