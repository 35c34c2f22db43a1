SELECT 'fast-messages' AS topic, record_key, payload FROM stamped_outbox
