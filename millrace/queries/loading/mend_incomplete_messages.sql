WITH opened AS (
    SELECT message_id, list_sort(list_distinct(keys)) = ['payload', 'schema'] AS was_wrapped,
        if(was_wrapped, fields[list_position(keys, 'payload')], doc) AS body
    FROM messages WHERE is_readable AND NOT is_complete
),
members AS (
    SELECT message_id, was_wrapped, key, arg_max_null(value, place) AS value, max(place) AS place
    FROM (
        SELECT *, unnest(json_keys(body)) AS key, unnest(json_extract_string(body, '$.*')) AS value,
            generate_subscripts(json_keys(body), 1) AS place
        FROM opened WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
    )
    GROUP BY message_id, was_wrapped, key
),
ranked AS (
    SELECT *, translate(lower(key), '-_ ', '') AS letters,
        (key IN ('name', 'eventId', 'ingestionTs'), place) AS preference
    FROM members WHERE value IS NOT NULL
)
SELECT message_id,
    arg_max(value, preference) FILTER (letters = 'name') AS record_name,
    arg_max(value, preference) FILTER (letters = 'eventid') AS record_event,
    arg_max(value, preference) FILTER (letters = 'ingestionts') AS record_ts,
    was_wrapped
FROM ranked
GROUP BY message_id, was_wrapped
HAVING record_name IS NOT NULL AND record_event IS NOT NULL AND record_ts IS NOT NULL
