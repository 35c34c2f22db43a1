SELECT record_key, payload FROM stamped_outbox
