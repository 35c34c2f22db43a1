WITH saved AS (
    SELECT consumer_group, topic, partition_no, committed_at, max(next_offset) AS next_offset
    FROM commits GROUP BY ALL
),
ends AS (
    SELECT *, (
        SELECT max(log_offset) + 1 FROM log
        WHERE log.topic = saved.topic AND log.partition_no = saved.partition_no
            AND log.sent_at <= saved.committed_at
    ) AS end_offset
    FROM saved
)
SELECT *, if(end_offset < next_offset, 0, end_offset - next_offset) AS offset_lag,
    (next_offset < lag(next_offset) OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY committed_at
    )) IS TRUE AS went_back
FROM ends
