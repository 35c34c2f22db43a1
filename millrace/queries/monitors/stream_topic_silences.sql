SELECT topic, sent_at AS silent_from,
    lead(sent_at) OVER (PARTITION BY topic ORDER BY sent_at) AS resumed_at
FROM (SELECT DISTINCT topic, sent_at FROM log)
QUALIFY coalesce(resumed_at, max(sent_at) OVER ()) > silent_from + INTERVAL 30 MINUTES
