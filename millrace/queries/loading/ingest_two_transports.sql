WITH by_topic AS (
    SELECT concat_ws('-', topic, partition_no, log_offset) AS source_id, topic, value_bytes
    FROM active_log
),
by_subscription AS (
    SELECT coalesce(origin_topic || '-' || origin_partition || '-' || origin_offset,
            'direct:' || message_id) AS source_id,
        message_id, record_data
    FROM envelopes
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY message_id) = 1
),
merged AS (
    SELECT source_id,
        CASE WHEN topic IS NULL THEN 'subscription' WHEN message_id IS NULL THEN 'topic'
            ELSE 'both' END AS seen_on,
        if(topic IS NULL, record_data, value_bytes) AS payload
    FROM by_topic FULL JOIN by_subscription USING (source_id)
)
SELECT source_id, seen_on, record_name, record_event, record_ts
FROM merged JOIN payloads ON payload IS NOT DISTINCT FROM bytes
