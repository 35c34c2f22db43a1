SELECT record_name, record_event, record_ts, '2024-02-01 10:07:05.123' AS load_ts,
    fields[list_position(keys, 'schemaVersion')] AS schema_version,
    fields[list_position(keys, 'channel')] AS channel,
    list_sort(list_filter(list_distinct(keys),
        lambda k: k NOT IN ('name', 'eventId', 'ingestionTs', 'schemaVersion', 'channel')))
        AS unknown_keys
FROM parsed_deliveries
UNION ALL BY NAME
SELECT * FROM warehouse_rows
