SELECT named_at::DATE AS event_day, record_name, record_event, record_ts, load_ts
FROM warehouse WHERE (named_at::DATE BETWEEN '2023-10-25' AND '2023-10-27') IS NOT TRUE
UNION ALL
SELECT named_at::DATE, record_name, record_event, record_ts, '2024-02-01 10:07:05.123'
FROM messages WHERE named_at::DATE BETWEEN '2023-10-25' AND '2023-10-27'
