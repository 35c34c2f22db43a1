SELECT origin_topic, date_trunc('hour', published_at) AS window_start, count(*) AS n_rows,
    count(*) FILTER (NOT is_complete) AS n_bad, n_bad / n_rows AS bad_share
FROM parsed_deliveries
WHERE published_at IS NOT NULL
GROUP BY origin_topic, window_start
HAVING n_bad >= 5 AND 5 * n_bad > n_rows
