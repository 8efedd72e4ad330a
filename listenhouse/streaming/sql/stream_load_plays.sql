SELECT play_id, track_id, album.id AS album_id, artist.id AS artist_id, played_at
FROM items ANTI JOIN fct_plays USING (play_id)
WHERE raw_time IS NULL OR played_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_id
    ORDER BY load_date, track_id NULLS FIRST, album.id NULLS FIRST, artist.id NULLS FIRST) = 1
