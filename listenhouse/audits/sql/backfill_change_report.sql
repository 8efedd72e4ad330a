WITH features AS (
    SELECT unnest(['danceability', 'energy', 'speechiness', 'acousticness', 'instrumentalness',
                   'liveness', 'valence', 'tempo', 'key', 'duration_ms']) AS feature
), old_values AS (
    SELECT track_id, feature, old_value, true AS is_stored
    FROM (SELECT * EXCLUDE (name, popularity, track_type) FROM dim_tracks)
    UNPIVOT INCLUDE NULLS (old_value FOR feature IN (COLUMNS(* EXCLUDE (track_id))))
), new_values AS (
    FROM current_features UNPIVOT (new_value FOR feature IN (COLUMNS(* EXCLUDE (track_id))))
)
SELECT feature,
       count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS filled,
       count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS erased,
       count(*) FILTER (old_value <> new_value) AS changed,
       count(*) FILTER (old_value = new_value) AS unchanged,
       count(is_stored) FILTER (old_value IS NULL AND new_value IS NULL) AS still_null
FROM features LEFT JOIN old_values USING (feature) LEFT JOIN new_values USING (track_id, feature)
GROUP BY feature
