SELECT message_id, octet_length(record_data) AS n_bytes, encode(text) = record_data AS is_utf8,
    text AS payload_text
FROM parsed_deliveries
