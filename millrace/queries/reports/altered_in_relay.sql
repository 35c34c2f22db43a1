SELECT DISTINCT message_id, topic, partition_no, log_offset,
    octet_length(value_bytes) AS sent_bytes, octet_length(record_data) AS relayed_bytes
FROM deliveries JOIN log USING (topic, partition_no, log_offset)
WHERE record_data IS DISTINCT FROM value_bytes
