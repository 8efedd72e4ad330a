SELECT track_id, name, popularity, track_type, f.* EXCLUDE (track_id)
FROM dim_tracks LEFT JOIN current_features f USING (track_id)
