SELECT p.*, track_name, duration_ms, album_name, release_date, artist_name
FROM (SELECT DISTINCT * FROM fct_plays) p
LEFT JOIN (SELECT track_id, min(name) AS track_name, min(duration_ms) AS duration_ms
           FROM dim_tracks GROUP BY track_id) USING (track_id)
LEFT JOIN (SELECT album_id, min(name) AS album_name, min(release_date) AS release_date
           FROM dim_albums GROUP BY album_id) USING (album_id)
LEFT JOIN (SELECT artist_id, min(name) AS artist_name
           FROM dim_artists GROUP BY artist_id) USING (artist_id)
