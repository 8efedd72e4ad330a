SELECT date_trunc('hour', played_at) AS hour_start, count(*) AS listens,
       count(DISTINCT listener_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM listens GROUP BY hour_start
