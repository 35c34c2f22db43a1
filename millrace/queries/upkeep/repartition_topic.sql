WITH key_words AS (
    SELECT key_bytes, octet_length(key_bytes) AS size,
        list_transform(regexp_extract_all(hex(key_bytes) || '00000000', '.{8}'),
            lambda word: ('0x' || word[7:8] || word[5:6] || word[3:4] || word[1:2])::BIGINT
        ) AS words
    FROM (SELECT DISTINCT key_bytes FROM log WHERE key_bytes IS NOT NULL)
),
hashes AS (
    SELECT key_bytes,
        list_reduce(
            list_transform(words[:size // 4], lambda word: word * 1540483477 % 4294967296),
            lambda h, k: xor(h * 1540483477, xor(k, k >> 24) * 1540483477) % 4294967296,
            xor(2538058380, size)) AS body,
        if(size % 4 = 0, body, xor(body, words[-1]) * 1540483477 % 4294967296) AS whole,
        xor(whole, whole >> 13) * 1540483477 % 4294967296 AS mixed,
        xor(mixed, mixed >> 15) % 2147483648 AS number
    FROM key_words
),
placed AS (
    SELECT *, 2 * count(DISTINCT partition_no) OVER (PARTITION BY topic) AS n,
        (coalesce(number, log_offset) % n + n) % n AS new_partition,
        max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS mark
    FROM log LEFT JOIN hashes USING (key_bytes)
)
SELECT topic, partition_no, log_offset, new_partition,
    row_number() OVER (PARTITION BY topic, new_partition ORDER BY mark, partition_no, log_offset)
        - 1 AS new_offset,
    hex(key_bytes) AS key_hex, hex(value_bytes) AS value_hex, sent_at
FROM placed
