SELECT topic, partition_no, log_offset, texts.text AS record_key, parsed_log.text AS payload
FROM parsed_log LEFT JOIN texts ON texts.bytes = key_bytes
