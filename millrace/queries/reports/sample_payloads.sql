SELECT message_id, origin_topic,
    CASE WHEN NOT is_readable THEN 'unreadable' WHEN is_complete THEN 'complete'
        ELSE 'incomplete' END AS status,
    count(*) OVER (PARTITION BY origin_topic, status) AS n_in_stratum, hex(record_data) AS data_hex
FROM messages
QUALIFY row_number() OVER (PARTITION BY origin_topic, status ORDER BY sha256(message_id)) <= 20
