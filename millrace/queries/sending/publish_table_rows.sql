SELECT 'table-rows' AS topic, producer_id::VARCHAR AS record_key,
    concat(
        '{"outbox_id":', outbox_id,
        ',"created_at":', coalesce(strftime(created_utc, '"%Y-%m-%dT%H:%M:%S.%fZ"'), 'null'),
        ',"note":', coalesce(to_json(note), 'null'),
        ',"amount":', coalesce(amount::VARCHAR, 'null'),
        ',"urgent":', coalesce(urgent::VARCHAR, 'null'),
        ',"tags":', coalesce(to_json(tags), 'null'),
        ',"device":', coalesce(to_json(device), 'null'), '}'
    ) AS payload
FROM stamped_outbox
