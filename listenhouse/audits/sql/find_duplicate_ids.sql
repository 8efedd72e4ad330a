WITH records AS (
    SELECT 'dim_albums' AS table_name, album_id AS record_id, * FROM dim_albums
    UNION ALL BY NAME SELECT 'dim_artists' AS table_name, artist_id AS record_id, * FROM dim_artists
    UNION ALL BY NAME SELECT 'dim_tracks' AS table_name, track_id AS record_id, * FROM dim_tracks
    UNION ALL BY NAME SELECT 'fct_plays' AS table_name, play_id AS record_id, * FROM fct_plays
)
SELECT table_name, record_id, sum(equal_rows)::BIGINT AS copies, count(*) AS variants
FROM (SELECT *, count(*) AS equal_rows FROM records GROUP BY ALL)
GROUP BY table_name, record_id HAVING copies > 1
