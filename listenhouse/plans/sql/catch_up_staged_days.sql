SELECT table_name, record_id, min(load_date) AS load_date
FROM staged_ids s
ANTI JOIN stored_ids t
    ON t.table_name = s.table_name AND t.record_id IS NOT DISTINCT FROM s.record_id
WHERE accepted
GROUP BY table_name, record_id
