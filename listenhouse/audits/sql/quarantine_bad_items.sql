SELECT page_id, NULL::INT AS position, 'no_items' AS reason
FROM history_pages p WHERE p.items IS NULL
UNION ALL
SELECT page_id, position, 'no_track' FROM elements WHERE track IS NULL
UNION ALL
SELECT page_id, position, 'no_album' FROM items WHERE album IS NULL
UNION ALL
SELECT page_id, position, 'no_artist' FROM items WHERE album IS NOT NULL AND artist IS NULL
UNION ALL
SELECT page_id, position, 'bad_release_date'
          FROM items ANTI JOIN release_dates ON raw_date = album.release_date
          WHERE album IS NOT NULL
UNION ALL
SELECT page_id, position, 'bad_played_at' FROM items WHERE played_at IS NULL
UNION ALL
SELECT page_id, position, 'no_features' FROM items ANTI JOIN audio_features ON id = track_id
