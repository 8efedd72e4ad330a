SELECT response_id, position::INT AS position, item ->> '$.played_at' AS played_at,
       item ->> '$.track.id' AS track_id, item ->> '$.track.name' AS track_name,
       (item ->> '$.track.popularity')::BIGINT AS popularity,
       item ->> '$.track.album.id' AS album_id,
       item ->> '$.track.album.release_date' AS release_date,
       item ->> '$.track.album.artists[0].id' AS artist_id
FROM (SELECT response_id, generate_subscripts(list, 1) - 1 AS position, unnest(list) AS item
      FROM (SELECT response_id, json_extract(document, '$.items[*]') AS list
            FROM responses WHERE status = 'readable'))
WHERE json_type(item, '$.track') = 'OBJECT'
