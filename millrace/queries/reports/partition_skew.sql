WITH partitions AS (
    SELECT topic, partition_no, count(*) AS n_records,
        coalesce(sum(octet_length(value_bytes)), 0)::BIGINT AS n_bytes,
        count(*) - count(key_bytes) AS n_keyless, count(DISTINCT key_bytes) AS n_keys
    FROM log GROUP BY ALL
),
top_keys AS (
    SELECT topic, partition_no, hex(key_bytes) AS top_key_hex, count(*) AS n
    FROM log WHERE key_bytes IS NOT NULL GROUP BY topic, partition_no, top_key_hex
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY n DESC, top_key_hex) = 1
)
SELECT partitions.*, top_key_hex, coalesce(n, 0) AS top_key_records,
    n_records / avg(n_records) OVER (PARTITION BY topic) AS load_ratio
FROM partitions LEFT JOIN top_keys USING (topic, partition_no)
