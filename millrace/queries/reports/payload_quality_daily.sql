WITH judged AS (
    SELECT *, coalesce(record_event, '') SIMILAR TO
        '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}' AS has_uuid
    FROM messages
)
SELECT origin_topic, published_at::DATE AS publish_day, count(*) AS n_messages,
    count(*) FILTER (NOT is_readable) AS n_unreadable,
    count(*) FILTER (is_readable AND named_at IS NULL) AS n_bad_name,
    count(*) FILTER (is_readable AND NOT has_uuid) AS n_bad_event_id,
    count(*) FILTER (is_readable AND stamped_at IS NULL) AS n_bad_stamp,
    count(*) FILTER (named_at IS NOT NULL AND has_uuid AND stamped_at IS NOT NULL) AS n_valid
FROM judged
GROUP BY ALL
