SELECT table_name, record_id FROM staged_ids
WHERE accepted AND load_date = (SELECT max(load_date) FROM staged_ids)
EXCEPT SELECT * FROM stored_ids
