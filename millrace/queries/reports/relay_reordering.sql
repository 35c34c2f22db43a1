SELECT topic, partition_no, count(*) AS n_relayed,
    count(*) FILTER (relayed_at < mark) AS n_overtaking,
    max(epoch_us(mark) // 1000 - epoch_us(relayed_at) // 1000) FILTER (relayed_at < mark)
        AS max_lead_ms
FROM (
    SELECT *, max(relayed_at) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS mark
    FROM relayed_log WHERE relayed_at IS NOT NULL
)
GROUP BY ALL
