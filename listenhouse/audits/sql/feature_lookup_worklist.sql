SELECT track_id, if(lookup_id IS NULL, 'never_looked_up', 'incomplete') AS reason,
       (SELECT count(*) FROM audio_features WHERE id = c.track_id) AS lookups,
       fetched_at AS last_lookup_at,
       (SELECT count(*) FROM items i WHERE i.track_id = c.track_id) AS items
FROM (SELECT track_id FROM items UNION SELECT track_id FROM dim_tracks) c
LEFT JOIN latest_lookups USING (track_id)
WHERE track_id IS NOT NULL
  AND list_count([danceability, energy, speechiness, acousticness, instrumentalness, liveness,
                  valence, tempo, key, duration_ms]) < 10
