WITH records AS (
    SELECT *, if(topic = 'user-records',
        coalesce(key_bytes, encode('user-' || fields[list_position(keys, 'id')])),
        NULL) AS user_key,
        row_number() OVER (ORDER BY sent_at, partition_no, log_offset) AS place
    FROM parsed_log
)
SELECT topic, partition_no, log_offset, hex(key_bytes) AS key_hex, hex(value_bytes) AS value_hex,
    sent_at
FROM records
QUALIFY user_key IS NULL OR value_bytes IS NULL
    OR place > max(if(value_bytes IS NULL, place, 0)) OVER (PARTITION BY user_key)
