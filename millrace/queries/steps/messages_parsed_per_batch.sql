SELECT message_id, record_name, record_event, record_ts FROM parsed_deliveries
