WITH records AS (
    SELECT 'dim_albums' AS table_name, album_id AS record_id, * FROM staged_albums
    UNION ALL BY NAME
    SELECT 'dim_artists' AS table_name, artist_id AS record_id, * FROM staged_artists
    UNION ALL BY NAME
    SELECT 'dim_tracks' AS table_name, track_id AS record_id, * FROM staged_tracks
    UNION ALL BY NAME
    SELECT 'fct_plays' AS table_name, play_id AS record_id, * FROM staged_plays
), staged AS (
    SELECT table_name, record_id, sum(copies)::BIGINT AS staged_rows, count(*) AS variants
    FROM (SELECT * EXCLUDE (load_date), count(*) AS copies FROM records GROUP BY ALL)
    GROUP BY table_name, record_id
)
SELECT s.*, count(t.table_name) AS stored_rows, count(t.table_name) = 0 AS is_new
FROM staged s
LEFT JOIN stored_ids t
    ON t.table_name = s.table_name AND t.record_id IS NOT DISTINCT FROM s.record_id
GROUP BY ALL
