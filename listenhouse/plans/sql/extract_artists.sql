SELECT artist.id AS artist_id, artist.name, artist.type AS artist_type, load_date
FROM items WHERE artist IS NOT NULL
