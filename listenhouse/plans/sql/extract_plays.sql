SELECT play_id, track_id, album.id AS album_id, artist.id AS artist_id, raw_time AS played_at,
       load_date
FROM items
