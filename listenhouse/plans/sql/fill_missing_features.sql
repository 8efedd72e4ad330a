SELECT * EXCLUDE (had),
       (list_count([danceability, energy, speechiness, acousticness, instrumentalness, liveness,
                    valence, tempo, key, duration_ms]) - had)::INT AS filled_count
FROM (SELECT track_id, name, popularity, track_type,
             coalesce(t.danceability, f.danceability) AS danceability,
             coalesce(t.energy, f.energy) AS energy,
             coalesce(t.speechiness, f.speechiness) AS speechiness,
             coalesce(t.acousticness, f.acousticness) AS acousticness,
             coalesce(t.instrumentalness, f.instrumentalness) AS instrumentalness,
             coalesce(t.liveness, f.liveness) AS liveness,
             coalesce(t.valence, f.valence) AS valence,
             coalesce(t.tempo, f.tempo) AS tempo,
             coalesce(t.key, f.key) AS key,
             coalesce(t.duration_ms, f.duration_ms) AS duration_ms,
             list_count([t.danceability, t.energy, t.speechiness, t.acousticness,
                         t.instrumentalness, t.liveness, t.valence, t.tempo, t.key, t.duration_ms])
                 AS had
      FROM dim_tracks t LEFT JOIN current_features f USING (track_id))
