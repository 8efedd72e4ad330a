WITH appended AS (
    SELECT table_name, record_id FROM staged_ids WHERE accepted EXCEPT FROM stored_ids
),
tracks AS (
    SELECT record_id, count(*) AS copies FROM (FROM stored_ids UNION ALL FROM appended)
    WHERE table_name = 'dim_tracks' GROUP BY record_id
)
SELECT 'development.dim_tracks' AS table_name, record_id, copies, f.* EXCLUDE (track_id)
FROM tracks LEFT JOIN current_features f ON record_id = track_id
UNION ALL BY NAME
SELECT 'core.' || table_name AS table_name, record_id, 1::BIGINT AS copies FROM appended
