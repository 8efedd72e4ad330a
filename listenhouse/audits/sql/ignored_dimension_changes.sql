WITH compared AS (
    SELECT 'dim_albums' AS table_name, album_id AS record_id, load_date, MAP {
               'name': bool_and(s.name IS DISTINCT FROM t.name),
               'album_type': bool_and(s.album_type IS DISTINCT FROM t.album_type)} AS differs
    FROM (SELECT *, row_number() OVER () AS line FROM staged_albums) s
    JOIN dim_albums t USING (album_id) GROUP BY line, album_id, load_date
    UNION ALL
    SELECT 'dim_artists', artist_id, load_date, MAP {
               'name': bool_and(s.name IS DISTINCT FROM t.name),
               'artist_type': bool_and(s.artist_type IS DISTINCT FROM t.artist_type)}
    FROM (SELECT *, row_number() OVER () AS line FROM staged_artists) s
    JOIN dim_artists t USING (artist_id) GROUP BY line, artist_id, load_date
    UNION ALL
    SELECT 'dim_tracks', track_id, load_date, MAP {
               'name': bool_and(s.name IS DISTINCT FROM t.name),
               'popularity': bool_and(s.popularity IS DISTINCT FROM t.popularity),
               'track_type': bool_and(s.track_type IS DISTINCT FROM t.track_type)}
    FROM (SELECT *, row_number() OVER () AS line FROM staged_tracks) s
    JOIN dim_tracks t USING (track_id) GROUP BY line, track_id, load_date
)
SELECT table_name, record_id, entry.key AS column_name, count(*) AS differing_rows,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM (SELECT *, unnest(map_entries(differs)) AS entry FROM compared)
WHERE entry.value
GROUP BY ALL
