SELECT artist_id, name, artist_type
FROM staged_artists s
WHERE NOT EXISTS (FROM dim_artists t WHERE t.artist_id IS NOT DISTINCT FROM s.artist_id)
QUALIFY row_number() OVER (
    PARTITION BY artist_id ORDER BY load_date, name NULLS FIRST, artist_type NULLS FIRST) = 1
