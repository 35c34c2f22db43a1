SELECT partition_no, log_offset, is_readable,
    CASE WHEN json_type(doc, '$.id') LIKE '%INT' THEN try_cast(doc ->> '$.id' AS BIGINT) END
        AS user_id,
    doc ->> '$.email' AS email,
    doc ->> '$.company' AS company,
    doc ->> '$.country' AS country,
    CASE WHEN (doc ->> '$.created_at') SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z'
        THEN try_cast(doc ->> '$.created_at' AS TIMESTAMP) END AS created_at,
    CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN doc ->> '$.tags[*]' END AS tags,
    doc ->> '$.plan.tier' AS plan_tier,
    CASE WHEN json_type(doc, '$.plan.seats') LIKE '%INT'
        THEN try_cast(doc ->> '$.plan.seats' AS BIGINT) END AS plan_seats
FROM parsed_log
WHERE topic = 'user-records'
