SELECT concat_ws('-', topic, partition_no, log_offset) AS message_id,
    hex(value_bytes) AS data_hex,
    strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS publish_time
FROM active_log ANTI JOIN deliveries USING (topic, partition_no, log_offset)
WHERE sent_at < TIMESTAMP '2023-11-05 23:00:00'
