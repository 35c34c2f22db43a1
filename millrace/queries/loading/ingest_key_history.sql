SELECT hex(key_bytes) AS key_hex, sent_at AS valid_from,
    lead(sent_at) OVER (PARTITION BY key_bytes ORDER BY sent_at, partition_no, log_offset)
        AS valid_to,
    fields[list_position(keys, 'email')] AS email,
    fields[list_position(keys, 'company')] AS company,
    fields[list_position(keys, 'country')] AS country
FROM parsed_log
WHERE topic = 'user-records' AND key_bytes IS NOT NULL AND (is_readable OR value_bytes IS NULL)
QUALIFY value_bytes IS NOT NULL AND valid_to IS DISTINCT FROM sent_at
