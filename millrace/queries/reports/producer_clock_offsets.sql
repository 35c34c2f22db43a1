WITH timed AS (
    SELECT *, 15 * floor(date_diff('millisecond', named_at, stamped_at) / 900000 + 0.5) AS minutes
    FROM parsed_log WHERE named_at IS NOT NULL AND stamped_at IS NOT NULL
)
SELECT topic, if(abs(minutes) <= 840, minutes, NULL)::INT AS offset_minutes, count(*) AS n_records,
    count(*) FILTER (abs(epoch_us(named_at) - epoch_us(sent_at)) > 86400000000) AS n_wrong_clock,
    min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM timed
GROUP BY ALL
