SELECT hex(key_bytes) AS key_hex, sent_at AS changed_at,
    fields[list_position(keys, 'email')] AS email,
    fields[list_position(keys, 'company')] AS company,
    fields[list_position(keys, 'country')] AS country
FROM parsed_log
WHERE topic = 'user-records' AND key_bytes IS NOT NULL AND (is_readable OR value_bytes IS NULL)
QUALIFY is_readable AND row_number() OVER (
    PARTITION BY key_bytes ORDER BY sent_at DESC, partition_no DESC, log_offset DESC
) = 1
