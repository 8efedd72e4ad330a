SELECT play_id, track_id, album_id, artist_id, t.played_at
FROM staged_plays s LEFT JOIN play_times t ON t.raw_time = s.played_at
WHERE (s.played_at IS NULL OR t.played_at IS NOT NULL)
  AND play_id NOT IN (SELECT play_id FROM fct_plays)
QUALIFY row_number() OVER (
    PARTITION BY play_id
    ORDER BY load_date, track_id NULLS FIRST, album_id NULLS FIRST, artist_id NULLS FIRST,
             t.played_at NULLS FIRST) = 1
