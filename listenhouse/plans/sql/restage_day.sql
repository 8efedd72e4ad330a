SELECT * FROM staged_plays WHERE load_date < (SELECT max(load_date) FROM staged_plays)
UNION ALL
SELECT play_id, track_id, album.id, artist.id, raw_time, load_date
FROM items WHERE load_date = (SELECT max(load_date) FROM staged_plays)
