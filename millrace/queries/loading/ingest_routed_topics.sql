SELECT parsed_log.topic, partition_no, log_offset,
    CASE WHEN route.topic IS NULL THEN 'no_route'
        WHEN enabled IS NOT TRUE THEN 'disabled'
        WHEN target_table IS NULL THEN 'no_target'
        ELSE 'loaded' END AS outcome,
    if(outcome = 'loaded', target_table, NULL) AS target_table,
    if(outcome = 'loaded', record_name, NULL) AS record_name,
    if(outcome = 'loaded', record_event, NULL) AS record_event,
    if(outcome = 'loaded', record_ts, NULL) AS record_ts
FROM parsed_log LEFT JOIN topic_routes AS route ON route.topic = parsed_log.topic
