SELECT album.id AS album_id, album.name, album.release_date, album.album_type, load_date
FROM items WHERE album IS NOT NULL
