WITH local AS (
    SELECT outbox_id, message_name, timezone(zones.name, created_at) AS wall_clock
    FROM stamped_outbox
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = coalesce(zone_id, 'UTC')
)
SELECT outbox_id, message_name,
    strftime(wall_clock, '%Y-%m-%d %H:%M:%S.%-M%-S') AS old_stamp,
    strftime(wall_clock, '%Y-%m-%d %H:%M:%S.%g') AS new_stamp
FROM local
