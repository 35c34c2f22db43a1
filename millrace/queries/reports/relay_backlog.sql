WITH checks AS (
    SELECT *,
        unnest(range(time_bucket(INTERVAL 5 MINUTES, sent_at), relayed_at, INTERVAL 5 MINUTES))
            AS checked_at
    FROM relayed_log
)
SELECT topic, checked_at, count(*) AS n_waiting, min(sent_at) AS oldest_sent_at
FROM checks
WHERE sent_at <= checked_at AND checked_at < relayed_at
GROUP BY ALL
