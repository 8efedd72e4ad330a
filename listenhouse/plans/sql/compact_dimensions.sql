SELECT table_name, record_id, name, count(*) OVER copies - 1 AS removed_rows
FROM (SELECT 'dim_albums' AS table_name, album_id AS record_id, name,
             list_count([name, release_date::TEXT, album_type]) AS filled
      FROM dim_albums
      UNION ALL
      SELECT 'dim_artists', artist_id, name, list_count([name, artist_type]) FROM dim_artists
      UNION ALL
      SELECT 'dim_tracks', track_id, name,
             list_count([name, track_type])
                 + list_count([popularity, danceability, energy, speechiness, acousticness,
                               instrumentalness, liveness, valence, tempo, key, duration_ms])
      FROM dim_tracks)
WINDOW copies AS (PARTITION BY table_name, record_id)
QUALIFY row_number() OVER (copies ORDER BY filled DESC, name NULLS FIRST) = 1
