SELECT message_id, publish_time, record_name, record_event, record_ts FROM messages
