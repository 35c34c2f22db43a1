SELECT 'fast-messages' AS topic, batch_id::VARCHAR AS record_key, payload FROM encoded_staged
