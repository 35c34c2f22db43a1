SELECT record_event, record_name, record_ts
FROM (
    SELECT record_event, record_name, record_ts, named_at FROM warehouse
    UNION ALL
    SELECT record_event, record_name, record_ts, named_at FROM messages
)
WHERE record_event NOT IN ('', 'null')
QUALIFY row_number() OVER (
    PARTITION BY record_event
    ORDER BY named_at DESC NULLS LAST, record_name DESC NULLS LAST, record_ts DESC NULLS LAST
) = 1
