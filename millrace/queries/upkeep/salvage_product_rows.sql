WITH names AS (
    SELECT DISTINCT load_ts, record_name, named_at FROM legacy WHERE named_at IS NOT NULL
),
stamps AS (SELECT DISTINCT load_ts, record_ts, stamped_at FROM legacy),
pairs AS (
    SELECT *, date_diff('second', date_trunc('second', named_at), stamped_at) + 56 * 900 AS lead,
        lead BETWEEN 0 AND 112 * 900 + 1 AND lead % 900 <= 1 AS fits
    FROM names JOIN stamps USING (load_ts)
),
certain AS (
    SELECT load_ts, nullif(min(record_event), 'null') AS record_event
    FROM legacy GROUP BY load_ts
    HAVING count(DISTINCT record_name) = 1 AND count(DISTINCT record_event) = 1
)
SELECT load_ts, record_name, count(*) FILTER (fits) AS n_fitting,
    if(n_fitting = 1, min(record_ts) FILTER (fits), NULL) AS record_ts,
    min(record_event) AS record_event
FROM pairs LEFT JOIN certain USING (load_ts)
GROUP BY load_ts, record_name
