SELECT * EXCLUDE (load_date),
       if(track_id IN (SELECT track_id FROM dim_tracks), 'updated', 'inserted') AS action
FROM staged_tracks WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY track_id
    ORDER BY load_date DESC, name DESC, popularity DESC, track_type DESC, danceability DESC,
             energy DESC, speechiness DESC, acousticness DESC, instrumentalness DESC,
             liveness DESC, valence DESC, tempo DESC, key DESC, duration_ms DESC) = 1
UNION ALL
SELECT *, 'kept' FROM dim_tracks ANTI JOIN staged_tracks USING (track_id)
