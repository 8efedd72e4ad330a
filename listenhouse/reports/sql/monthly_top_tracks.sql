WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month ORDER BY plays DESC, track_id))::INT AS place
    FROM (SELECT date_trunc('month', played_at)::DATE AS month, track_id,
                 count(DISTINCT play_id) AS plays
          FROM fct_plays WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL)
)
SELECT r.month, r.place AS chart_rank, r.track_id, r.plays,
       (SELECT min(name) FROM dim_tracks t WHERE t.track_id = r.track_id) AS track_name,
       before.place AS previous_rank
FROM ranked r
LEFT JOIN ranked before
    ON before.track_id = r.track_id AND before.month + INTERVAL 1 MONTH = r.month
WHERE r.place <= 10
