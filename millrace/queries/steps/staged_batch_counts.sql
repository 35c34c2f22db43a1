SELECT batch_id, count(*) AS n_records FROM staged_messages GROUP BY ALL
