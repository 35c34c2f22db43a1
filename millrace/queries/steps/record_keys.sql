SELECT outbox_id, record_key FROM stamped_outbox
