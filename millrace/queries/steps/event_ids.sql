SELECT outbox_id, event_id FROM stamped_outbox
