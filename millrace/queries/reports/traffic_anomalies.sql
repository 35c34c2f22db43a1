WITH grid AS (
    SELECT topic, sent_day + to_hours(hour_of_day) AS sent_hour, hour_of_day
    FROM (SELECT DISTINCT topic FROM log), (SELECT DISTINCT sent_at::DATE AS sent_day FROM log),
        range(24) AS hours(hour_of_day)
),
counts AS (
    SELECT topic, date_trunc('hour', sent_at) AS sent_hour, count(*) AS n FROM log GROUP BY ALL
),
centred AS (
    SELECT *, coalesce(n, 0) AS n_records,
        median(coalesce(n, 0)) OVER (PARTITION BY topic, hour_of_day) AS usual
    FROM grid LEFT JOIN counts USING (topic, sent_hour)
)
SELECT topic, sent_hour, n_records, usual,
    median(abs(n_records - usual)) OVER (PARTITION BY topic, hour_of_day) AS spread,
    abs(n_records - usual) > greatest(5 * spread, usual / 2, 5) AS is_anomaly
FROM centred
