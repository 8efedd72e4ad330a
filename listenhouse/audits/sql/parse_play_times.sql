SELECT s.played_at AS raw_time, t.played_at,
       CASE WHEN s.played_at IS NULL THEN 'missing' WHEN t.played_at IS NULL THEN 'bad'
            ELSE 'ok' END AS status,
       count(*) AS row_count
FROM staged_plays s LEFT JOIN play_times t ON t.raw_time = s.played_at
GROUP BY s.played_at, t.played_at
