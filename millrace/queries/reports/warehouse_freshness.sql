WITH aged AS (SELECT *, date_diff('millisecond', named_at, loaded_at) AS age FROM warehouse)
SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS n_rows, count(age) AS n_timed,
    count(*) FILTER (age > 60000) AS n_slow,
    list(age ORDER BY age NULLS LAST)[(n_timed + 1) // 2] AS median_age_ms, max(age) AS max_age_ms
FROM aged
GROUP BY load_hour
