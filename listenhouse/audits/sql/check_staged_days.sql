WITH missing AS (
    (SELECT 'dim_albums' AS table_name, album_id AS record_id, load_date FROM staged_plays
     UNION SELECT 'dim_artists', artist_id, load_date FROM staged_plays
     UNION SELECT 'dim_tracks', track_id, load_date FROM staged_plays)
    EXCEPT SELECT table_name, record_id, load_date FROM staged_ids
)
SELECT load_date,
       count(*) FILTER (staged = 'dim_albums') AS album_rows,
       count(*) FILTER (staged = 'dim_artists') AS artist_rows,
       count(*) FILTER (staged = 'dim_tracks') AS track_rows,
       count(*) FILTER (staged = 'fct_plays') AS play_rows,
       count(*) FILTER (lacking = 'dim_albums') AS missing_albums,
       count(*) FILTER (lacking = 'dim_artists') AS missing_artists,
       count(*) FILTER (lacking = 'dim_tracks') AS missing_tracks,
       count(DISTINCT staged) = 4 AND count(lacking) = 0 AS complete
FROM (SELECT load_date, table_name AS staged, NULL AS lacking FROM staged_ids
      UNION ALL SELECT load_date, NULL, table_name FROM missing WHERE record_id IS NOT NULL)
GROUP BY load_date
