SELECT topic, partition_no, log_offset, hex(key_bytes) AS key_hex, hex(value_bytes) AS value_hex,
    sent_at
FROM log
QUALIFY key_bytes IS NULL OR (value_bytes IS NOT NULL
    AND log_offset = max(log_offset) OVER (PARTITION BY topic, partition_no, key_bytes))
