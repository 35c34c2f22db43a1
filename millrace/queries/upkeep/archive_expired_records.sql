SELECT if(sent_at < TIMESTAMP '2023-11-06' - to_hours(retention_hours), 'archive', 'live') AS store,
    topic, sent_at::DATE AS sent_day, count(*) AS n_records,
    sum(coalesce(octet_length(key_bytes), 0) + coalesce(octet_length(value_bytes), 0))::BIGINT
        AS n_bytes
FROM log LEFT JOIN topic_routes USING (topic)
GROUP BY ALL
