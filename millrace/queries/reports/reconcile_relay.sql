WITH sent AS (SELECT value_bytes, count(*) AS n FROM active_log GROUP BY ALL),
relayed AS (SELECT record_data, count(DISTINCT message_id) AS n FROM envelopes GROUP BY ALL)
SELECT sha256(coalesce(value_bytes, record_data)) AS payload_sha256,
    coalesce(sent.n, 0) AS n_sent, coalesce(relayed.n, 0) AS n_relayed,
    CASE WHEN n_relayed < n_sent THEN 'missing' WHEN n_sent = 0 THEN 'foreign' ELSE 'surplus' END
        AS verdict
FROM sent FULL JOIN relayed ON value_bytes IS NOT DISTINCT FROM record_data
WHERE n_sent <> n_relayed
