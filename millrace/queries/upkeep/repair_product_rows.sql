SELECT record_name, record_event, record_ts, min(load_ts) AS load_ts, count(*) AS n_copies
FROM legacy_rows AS stored
WHERE (record_name, record_event, record_ts) <> ('null', 'null', 'null') AND EXISTS (
    FROM parsed_log AS sent
    WHERE coalesce(sent.record_name, 'null') = stored.record_name
        AND coalesce(sent.record_event, 'null') = stored.record_event
        AND coalesce(sent.record_ts, 'null') = stored.record_ts
)
GROUP BY ALL
