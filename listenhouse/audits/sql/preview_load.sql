SELECT table_name,
       (SELECT count(*) FROM staged_ids s WHERE s.table_name = n.table_name) AS staged_rows,
       (SELECT count(*) FROM staged_ids s WHERE s.table_name = n.table_name AND NOT accepted)
           AS rejected_rows,
       count(is_new) AS accepted_ids,
       count(*) FILTER (NOT is_new) AS stored_ids,
       count(*) FILTER (is_new) AS new_ids
FROM table_names n
LEFT JOIN (
    SELECT DISTINCT table_name, record_id, NOT EXISTS (
        FROM stored_ids t
        WHERE t.table_name = s.table_name
          AND t.record_id IS NOT DISTINCT FROM s.record_id) AS is_new
    FROM staged_ids s WHERE accepted) USING (table_name)
GROUP BY n.table_name
