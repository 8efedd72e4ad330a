SELECT artist_id, year(played_at)::INT AS play_year, artist_name, count(*) AS plays,
       count(DISTINCT track_id) AS tracks, coalesce(sum(length), 0)::BIGINT AS listening_ms,
       count(*) - count(length) AS unknown_length_plays
FROM (SELECT DISTINCT * FROM fct_plays WHERE artist_id IS NOT NULL AND played_at IS NOT NULL)
LEFT JOIN (SELECT track_id, max(duration_ms) AS length
           FROM dim_tracks WHERE duration_ms > 0 GROUP BY track_id) USING (track_id)
LEFT JOIN (SELECT artist_id, min(name) AS artist_name
           FROM dim_artists GROUP BY artist_id) USING (artist_id)
GROUP BY artist_id, play_year, artist_name
