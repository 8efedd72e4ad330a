SELECT from_track_id, to_track_id, count(*) AS transitions,
       count(DISTINCT listener_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY from_track_id) AS share
FROM (SELECT listener_id, track_id AS from_track_id, lead(track_id) OVER in_order AS to_track_id
      FROM session_listens
      WINDOW in_order AS (PARTITION BY listener_id, session_number ORDER BY played_at, track_id))
WHERE to_track_id IS NOT NULL
GROUP BY from_track_id, to_track_id
