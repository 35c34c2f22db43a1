WITH published AS (
    SELECT record_event, count(*) AS n, min(sent_at) AS first_sent_at FROM parsed_log GROUP BY ALL
),
delivered AS (
    SELECT record_event, count(*) AS n, min(published_at) AS first_published_at
    FROM parsed_deliveries GROUP BY ALL
),
loaded AS (
    SELECT record_event, count(*) AS n, min(loaded_at) AS first_loaded_at
    FROM warehouse GROUP BY ALL
)
SELECT record_event AS event_id, coalesce(published.n, 0) AS n_published,
    coalesce(delivered.n, 0) AS n_delivered, coalesce(loaded.n, 0) AS n_loaded,
    first_sent_at, first_published_at, first_loaded_at
FROM published FULL JOIN delivered USING (record_event) FULL JOIN loaded USING (record_event)
WHERE record_event NOT IN ('', 'null')
