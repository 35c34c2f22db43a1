WITH identified AS (SELECT * FROM parsed_log WHERE record_event NOT IN ('', 'null'))
SELECT 'event_id' AS kind, record_event AS identifier,
    count(DISTINCT (record_name, record_ts)) AS n_variants, count(*) AS n_records
FROM identified GROUP BY record_event HAVING n_variants > 1
UNION ALL
SELECT 'name', record_name, count(DISTINCT record_event) AS n_variants, count(*)
FROM identified WHERE record_name IS NOT NULL GROUP BY record_name HAVING n_variants > 1
