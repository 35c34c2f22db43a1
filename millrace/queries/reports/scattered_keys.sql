SELECT hex(key_bytes) AS key_hex, topic, count(*) AS n_partitions, sum(n)::BIGINT AS n_records,
    first(partition_no ORDER BY n DESC, partition_no) AS home_partition,
    (sum(n) - max(n))::BIGINT AS n_strays
FROM (SELECT topic, key_bytes, partition_no, count(*) AS n FROM log GROUP BY ALL)
WHERE key_bytes IS NOT NULL
GROUP BY topic, key_bytes
HAVING count(*) > 1
