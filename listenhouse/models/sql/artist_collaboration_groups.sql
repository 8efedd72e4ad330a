WITH RECURSIVE credits AS (
    SELECT DISTINCT album_id, artist.id AS artist_id
    FROM (SELECT album.id AS album_id, unnest(album.artists) AS artist FROM items)
    WHERE album_id IS NOT NULL AND artist.id IS NOT NULL
),
reached (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT r.artist_id, shared.artist_id
    FROM reached r
    JOIN credits own ON own.artist_id = r.other_id
    JOIN credits shared ON shared.album_id = own.album_id
)
SELECT artist_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id
