WITH per_track AS (
    SELECT listener_id, track_id, count(*) AS heard FROM listens GROUP BY ALL
), streaks AS (
    SELECT listener_id, count(*) AS days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY listener_id ORDER BY day))::INT AS streak
          FROM (SELECT DISTINCT listener_id, played_at::DATE AS day FROM listens))
    GROUP BY listener_id, streak
)
SELECT listener_id, sum(heard)::BIGINT AS listens, count(*) AS tracks, active_days, longest_streak,
       first(track_id ORDER BY heard DESC, track_id) AS top_track_id,
       max(heard) AS top_track_listens
FROM per_track
JOIN (SELECT listener_id, sum(days)::BIGINT AS active_days, max(days) AS longest_streak
      FROM streaks GROUP BY listener_id) USING (listener_id)
GROUP BY listener_id, active_days, longest_streak
