SELECT track_id, track.name, track.popularity, track.type AS track_type,
       f.* EXCLUDE (track_id), load_date
FROM items LEFT JOIN current_features f USING (track_id)
