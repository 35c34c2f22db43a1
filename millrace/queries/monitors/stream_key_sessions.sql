WITH paused AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY topic, key_bytes ORDER BY sent_at)
        + INTERVAL 30 SECONDS AS is_new
    FROM log WHERE key_bytes IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY topic, key_bytes ORDER BY sent_at)
        AS session_no
    FROM paused
)
SELECT topic, hex(key_bytes) AS key_hex, min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at, count(*) AS n_records
FROM numbered
GROUP BY topic, key_bytes, session_no
