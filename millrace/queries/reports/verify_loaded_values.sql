WITH stored AS (
    SELECT record_event, record_name, record_ts, count(*) AS n_rows
    FROM warehouse_rows WHERE record_event NOT IN ('', 'null') GROUP BY ALL
),
pairs AS (
    SELECT stored.*,
        coalesce(stored.record_name, 'null') = coalesce(messages.record_name, 'null') AS same_name,
        coalesce(stored.record_ts, 'null') = coalesce(messages.record_ts, 'null') AS same_stamp
    FROM stored JOIN messages USING (record_event)
)
SELECT record_event, record_name, record_ts, n_rows,
    bool_or(same_name) AS name_seen, bool_or(same_stamp) AS stamp_seen
FROM pairs
GROUP BY ALL
HAVING NOT bool_or(same_name AND same_stamp)
