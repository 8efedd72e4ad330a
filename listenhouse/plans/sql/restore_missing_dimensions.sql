WITH orphans AS (
    SELECT 'dim_albums' AS table_name, album_id AS record_id FROM fct_plays
    UNION SELECT 'dim_artists', artist_id FROM fct_plays
    UNION SELECT 'dim_tracks', track_id FROM fct_plays
    EXCEPT FROM stored_ids
),
candidates AS (
    SELECT 'dim_albums' AS table_name, album_id AS record_id, load_date, name,
           release_date AS raw_date
    FROM staged_albums
    UNION SELECT 'dim_artists', artist_id, load_date, name, NULL FROM staged_artists
    UNION SELECT 'dim_tracks', track_id, load_date, name, NULL FROM staged_tracks
    UNION SELECT 'dim_albums', album.id, load_date, album.name, album.release_date FROM items
    UNION SELECT 'dim_tracks', track_id, load_date, track.name, NULL FROM items
    UNION SELECT 'dim_artists', credit.id, load_date, credit.name, NULL
    FROM (SELECT load_date, unnest(album.artists) AS credit FROM items)
),
chosen AS (
    SELECT *,
           if(table_name = 'dim_albums' AND release_date IS NULL, 'undated', 'restored') AS status
    FROM candidates LEFT JOIN release_dates USING (raw_date)
    QUALIFY row_number() OVER (PARTITION BY table_name, record_id
                               ORDER BY status, load_date, name NULLS FIRST, release_date) = 1
)
SELECT table_name, record_id, coalesce(status, 'unresolved') AS status, name, release_date
FROM orphans LEFT JOIN chosen USING (table_name, record_id)
WHERE record_id IS NOT NULL
