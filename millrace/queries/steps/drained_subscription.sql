SELECT message_id, hex(record_data) AS data_hex, publish_time FROM envelopes
