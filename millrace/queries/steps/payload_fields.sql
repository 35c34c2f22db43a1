SELECT message_id, record_name AS name, record_event AS "eventId", record_ts AS "ingestionTs"
FROM parsed_deliveries
