WITH flags AS (
    SELECT batch_id, list_transform([message_name, event_id, ingestion_ts],
        lambda v: regexp_matches(coalesce(v, ''), '[''\\\r\n]')) AS unsafe
    FROM staged_messages
)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (list_bool_or(unsafe)) AS n_unsafe_rows,
    n_rows * n_rows * n_rows - count(*) FILTER (NOT unsafe[1]) * count(*) FILTER (NOT unsafe[2])
        * count(*) FILTER (NOT unsafe[3]) AS n_unsafe_statements
FROM flags
GROUP BY batch_id
HAVING n_unsafe_rows > 0
