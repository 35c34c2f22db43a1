SELECT batch_id, coalesce(a.message_name, 'null') AS record_name,
    coalesce(b.event_id, 'null') AS record_event, coalesce(c.ingestion_ts, 'null') AS record_ts,
    count(*) AS n_copies
FROM staged_messages AS a
JOIN staged_messages AS b USING (batch_id)
JOIN staged_messages AS c USING (batch_id)
GROUP BY ALL
