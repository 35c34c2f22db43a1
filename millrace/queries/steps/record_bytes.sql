SELECT hex(encode(batch_id::VARCHAR)) AS key_hex, hex(encode(payload)) AS value_hex
FROM encoded_staged
