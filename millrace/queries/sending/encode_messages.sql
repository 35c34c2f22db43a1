SELECT batch_id, payload, hex(encode(payload)) AS value_hex FROM encoded_staged
