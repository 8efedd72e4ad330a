SELECT *, count(*) OVER (PARTITION BY album_id) AS variants
FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM staged_albums)
QUALIFY row_number() OVER (
    PARTITION BY album_id
    ORDER BY name NULLS FIRST, release_date NULLS FIRST, album_type NULLS FIRST) = 1
