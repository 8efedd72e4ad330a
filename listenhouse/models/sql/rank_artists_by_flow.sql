WITH RECURSIVE artists AS (
    SELECT artist_id, 1 / count(*) OVER () AS even FROM artist_listens GROUP BY artist_id
),
flows AS (
    SELECT artist_id AS source, lead(artist_id) OVER in_order AS target
    FROM artist_listens
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, artist_id)
    QUALIFY source <> target AND lead(played_at) OVER in_order <= played_at + INTERVAL 30 MINUTE
),
shares AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM flows GROUP BY source, target
),
scores (step, artist_id, score) AS (
    SELECT 0, artist_id, even FROM artists
    UNION ALL
    SELECT step + 1, artist_id,
           0.15 * even + 0.85 * (coalesce(received, 0)
               + even * sum(if(artist_id IN (SELECT source FROM shares), 0, score)) OVER ())
    FROM scores
    JOIN artists USING (artist_id)
    LEFT JOIN (SELECT target AS artist_id, sum(score * share) AS received
               FROM scores JOIN shares ON source = scores.artist_id GROUP BY target)
        USING (artist_id)
    WHERE step < 20
)
SELECT artist_id, score FROM scores WHERE step = 20
