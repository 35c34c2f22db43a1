SELECT load_ts, count(*) AS n_rows, count(DISTINCT record_name) AS n_names,
    count(DISTINCT record_event) AS n_events, count(DISTINCT record_ts) AS n_stamps,
    count(DISTINCT (record_name, record_event, record_ts)) AS n_combinations,
    CASE WHEN cbrt(n_rows)::BIGINT ** 3 = n_rows THEN cbrt(n_rows)::BIGINT END AS n_messages,
    n_messages IS NOT NULL AND n_combinations = n_names * n_events * n_stamps AS looks_whole
FROM legacy_rows
GROUP BY load_ts
