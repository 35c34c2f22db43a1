SELECT outbox_id, producer_id, created_utc AS created_at,
    CASE WHEN sent_at IS NULL THEN 'unknown' WHEN value_bytes IS NULL THEN 'deleted'
        ELSE 'found' END AS user_state,
    sent_at AS changed_at,
    fields[list_position(keys, 'company')] AS company,
    fields[list_position(keys, 'country')] AS country
FROM stamped_outbox
LEFT JOIN (
    SELECT * FROM parsed_log WHERE topic = 'user-records' AND (is_readable OR value_bytes IS NULL)
) ON key_bytes = encode('user-' || producer_id) AND sent_at <= created_utc
QUALIFY 1 = row_number() OVER (
    PARTITION BY outbox_id ORDER BY sent_at DESC, partition_no DESC, log_offset DESC)
