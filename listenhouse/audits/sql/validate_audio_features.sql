SELECT lookup_id, name AS feature, id AS track_id, value
FROM (UNPIVOT audio_features ON COLUMNS(* EXCLUDE (lookup_id, fetched_at, id, loudness))::DOUBLE)
WHERE NOT CASE WHEN name = 'key' THEN value BETWEEN -1 AND 11
               WHEN name IN ('tempo', 'duration_ms') THEN value > 0 AND isfinite(value)
               ELSE value BETWEEN 0 AND 1 END
