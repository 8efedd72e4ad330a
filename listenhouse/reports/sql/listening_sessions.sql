SELECT listener_id, session_number, min(played_at) AS started_at, max(played_at) AS ended_at,
       count(*) AS listens, count(DISTINCT track_id) AS tracks,
       first(track_id ORDER BY played_at, track_id) AS first_track_id,
       last(track_id ORDER BY played_at, track_id) AS last_track_id
FROM session_listens GROUP BY listener_id, session_number
