-- The input tables with payloads parsed and times read, for the statements beside the queries.
-- Times are zoneless UTC. Single quotes are understood only in payloads without double quotes, and
-- text after an object not at all; the unit tests of the parser cover those cases.
WITH
all_bytes AS (
    SELECT record_data AS bytes FROM envelopes
    UNION SELECT value_bytes FROM topic_records
    UNION SELECT key_bytes FROM topic_records
),
texts AS (
    SELECT bytes, coalesce(
        try(decode(bytes)),
        -- Cut the bytes into sequences, whole or not, and replace those that do not decode.
        array_to_string(list_transform(
            regexp_extract_all(hex(bytes),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).(?:[89AB].)?'
                || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}|..'),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')
    ) AS text
    FROM all_bytes
),
objects AS (
    SELECT bytes, text,
        CASE WHEN regexp_matches(quoted, '^\s*\{') AND json_valid(quoted) THEN quoted END AS doc
    FROM (SELECT *, if(contains(text, '"'), text, replace(text, '''', '"')) AS quoted FROM texts)
),
payloads AS (
    SELECT bytes, text, doc, keys, fields,
        doc IS NOT NULL AS is_readable,
        fields[list_position(keys, 'name')] AS record_name,
        fields[list_position(keys, 'eventId')] AS record_event,
        fields[list_position(keys, 'ingestionTs')] AS record_ts,
        epoch_ms(try_cast(regexp_extract(record_name, '^FastMessage_(\d{1,13})$', 1) AS BIGINT))
            AS named_at,
        try_strptime(regexp_extract(record_ts, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            '%Y-%m-%d %H:%M:%S') AS stamped_at
    FROM (
        -- Reversed, so that the last of a repeated key is found first.
        SELECT *, list_reverse(json_keys(doc)) AS keys,
            list_reverse(json_extract_string(doc, '$.*')) AS fields
        FROM objects
    )
),
log AS (
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM topic_records
),
active_log AS (
    SELECT * FROM log
    WHERE topic IN (SELECT topic FROM topic_routes WHERE enabled AND target_table IS NOT NULL)
),
parsed_log AS (
    SELECT * FROM log JOIN payloads ON value_bytes IS NOT DISTINCT FROM bytes
),
deliveries AS (
    SELECT *, origin_topic AS topic, origin_partition AS partition_no, origin_offset AS log_offset,
        CASE WHEN publish_time SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z'
            THEN try_strptime(publish_time[:19], '%Y-%m-%dT%H:%M:%S') + to_microseconds(
                rpad(regexp_extract(publish_time, '\.(\d{1,6})', 1), 6, '0')::BIGINT)
        END AS published_at
    FROM envelopes
),
parsed_deliveries AS (
    SELECT *, record_name IS NOT NULL AND record_event IS NOT NULL AND record_ts IS NOT NULL
        AS is_complete
    FROM deliveries JOIN payloads ON record_data IS NOT DISTINCT FROM bytes
),
messages AS (
    SELECT DISTINCT * FROM parsed_deliveries
),
relayed_log AS (
    SELECT topic, partition_no, log_offset, sent_at, min(published_at) AS relayed_at
    FROM log LEFT JOIN deliveries USING (topic, partition_no, log_offset)
    GROUP BY ALL
),
stored_rows AS (
    SELECT *,
        epoch_ms(try_cast(regexp_extract(record_name, '^FastMessage_(\d{1,13})$', 1) AS BIGINT))
            AS named_at,
        try_strptime(regexp_extract(record_ts, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            '%Y-%m-%d %H:%M:%S') AS stamped_at,
        try_strptime(regexp_extract(load_ts, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            '%Y-%m-%d %H:%M:%S') AS loaded_at
    FROM (
        SELECT *, false AS is_legacy FROM warehouse_rows UNION ALL SELECT *, true FROM legacy_rows
    )
),
warehouse AS (SELECT * FROM stored_rows WHERE NOT is_legacy),
legacy AS (SELECT * FROM stored_rows WHERE is_legacy),
commits AS (
    SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at) FROM offset_commits
),
loader_positions AS (
    SELECT * FROM commits WHERE consumer_group = 'loader'
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_no ORDER BY committed_at DESC, next_offset DESC NULLS LAST
    ) = 1
),
stamped_outbox AS (
    SELECT *,
        make_timestamp(epoch_us(created_at)) AS created_utc,
        md5(outbox_id::VARCHAR) AS digest,
        'FastMessage_' || epoch_ms(date_trunc('millisecond', created_utc)) AS message_name,
        concat_ws('-', digest[1:8], digest[9:12], '4' || digest[14:16], '8' || digest[18:20],
            digest[21:32]) AS event_id,
        (('0x' || digest[25:32])::BIGINT % 2147483648)::VARCHAR AS record_key,
        strftime(created_utc, '%Y-%m-%d %H:%M:%S.%-M%-S') AS old_stamp,
        json_object('name', message_name, 'eventId', event_id, 'ingestionTs', old_stamp)::VARCHAR
            AS payload
    FROM outbox
),
encoded_staged AS (
    SELECT *,
        json_object('name', message_name, 'eventId', event_id, 'ingestionTs', ingestion_ts)::VARCHAR
            AS payload
    FROM staged_messages
)
