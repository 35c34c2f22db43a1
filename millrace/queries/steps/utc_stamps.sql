SELECT outbox_id, old_stamp, strftime(created_utc, '%Y-%m-%d %H:%M:%S.%g') AS new_stamp
FROM stamped_outbox
