WITH observations AS (
    SELECT track_id, fetched_at, max(track.popularity) AS popularity
    FROM items WHERE track_id IS NOT NULL AND track.popularity IS NOT NULL
    GROUP BY track_id, fetched_at
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY track_id, popularity ORDER BY fetched_at) AS run
    FROM observations
)
SELECT track_id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY track_id ORDER BY min(fetched_at)) AS valid_to,
       popularity, count(*) AS observations
FROM runs GROUP BY track_id, popularity, run
