SELECT message_name AS name, event_id AS "eventId", old_stamp AS "ingestionTs", record_key
FROM stamped_outbox
