SELECT album_id, name, d.release_date, album_type
FROM staged_albums s LEFT JOIN release_dates d ON d.raw_date = s.release_date
WHERE (s.release_date IS NULL OR d.release_date IS NOT NULL)
  AND NOT EXISTS (FROM dim_albums t WHERE t.album_id IS NOT DISTINCT FROM s.album_id)
QUALIFY row_number() OVER (
    PARTITION BY album_id
    ORDER BY load_date, name NULLS FIRST, d.release_date NULLS FIRST, album_type NULLS FIRST) = 1
