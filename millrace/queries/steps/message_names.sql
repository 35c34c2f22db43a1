SELECT outbox_id, message_name FROM stamped_outbox
