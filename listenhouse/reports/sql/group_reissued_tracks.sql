WITH issues AS (
    SELECT *, coalesce(length - lag(length) OVER by_length > 2000, true) AS opens
    FROM (SELECT DISTINCT artist_id, track_id FROM fct_plays WHERE artist_id IS NOT NULL)
    JOIN (SELECT track_id, lower(trim(min(name), ' ')) AS title, max(duration_ms) AS length
          FROM dim_tracks GROUP BY track_id) USING (track_id)
    WHERE title <> '' AND length > 0
    WINDOW by_length AS (PARTITION BY artist_id, title ORDER BY length, track_id)
), chained AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY artist_id, title ORDER BY length, track_id)
                  AS chain
    FROM issues
)
SELECT artist_id, track_id, min(track_id) OVER same AS canonical_track_id,
       count(*) OVER same AS group_size
FROM chained
WINDOW same AS (PARTITION BY artist_id, title, chain)
QUALIFY group_size > 1
