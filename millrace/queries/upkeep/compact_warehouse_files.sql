SELECT loaded_at::DATE AS load_day, record_name, record_event, record_ts, load_ts FROM warehouse
