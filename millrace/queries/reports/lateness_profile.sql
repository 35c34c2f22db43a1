WITH marked AS (
    SELECT *, max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS high_mark
    FROM log
)
SELECT topic, allowed_seconds, count(*) AS n_records,
    count(*) FILTER (high_mark > sent_at + to_seconds(allowed_seconds)) AS n_late,
    n_late / n_records AS late_share
FROM (SELECT *, unnest([0, 10, 60, 600, 3600, 86400]) AS allowed_seconds FROM marked)
GROUP BY topic, allowed_seconds
