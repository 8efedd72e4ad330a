SELECT album_id, credit.id AS artist_id, min(place)::INT AS best_position,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM (SELECT album.id AS album_id, fetched_at, generate_subscripts(album.artists, 1) - 1 AS place,
             unnest(album.artists) AS credit
      FROM items)
WHERE album_id IS NOT NULL AND credit.id IS NOT NULL
GROUP BY album_id, credit.id
