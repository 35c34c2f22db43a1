SELECT record_name, record_event, record_ts, min(load_ts) AS load_ts, count(*) AS n_copies
FROM warehouse_rows WHERE record_event NOT IN ('', 'null') GROUP BY ALL
UNION ALL
SELECT *, 1 FROM warehouse_rows WHERE coalesce(record_event, '') IN ('', 'null')
