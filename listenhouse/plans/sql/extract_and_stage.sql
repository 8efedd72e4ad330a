SELECT frame, load_date, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (SELECT 'album' AS frame, load_date, album.id AS id FROM items WHERE album IS NOT NULL
      UNION ALL SELECT 'artist', load_date, artist.id FROM items WHERE artist IS NOT NULL
      UNION ALL SELECT 'track', load_date, track_id FROM items
      UNION ALL SELECT 'play', load_date, play_id FROM items)
GROUP BY frame, load_date
