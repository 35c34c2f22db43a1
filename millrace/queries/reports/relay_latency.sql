WITH delayed AS (
    SELECT *, date_diff('millisecond', date_trunc('millisecond', sent_at),
        date_trunc('millisecond', relayed_at)) AS delay
    FROM relayed_log
),
hours AS (
    SELECT topic, date_trunc('hour', sent_at) AS sent_hour, count(*) AS n_records,
        count(delay) AS n_timed, list(delay ORDER BY delay NULLS LAST) AS delays
    FROM delayed GROUP BY ALL
)
SELECT * EXCLUDE (delays),
    delays[ceil(50 * n_timed / 100)::BIGINT] AS p50_ms,
    delays[ceil(95 * n_timed / 100)::BIGINT] AS p95_ms,
    delays[ceil(99 * n_timed / 100)::BIGINT] AS p99_ms,
    delays[n_timed] AS max_ms
FROM hours
