SELECT md5(concat_ws('-', listener_id, coalesce(track_id, 'None'), coalesce(raw_time, 'None')))
           AS play_id,
       listener_id, track_id, raw_time, played_at, min(fetched_at) AS first_fetched_at
FROM items WHERE raw_time IS NULL OR played_at IS NOT NULL
GROUP BY listener_id, track_id, raw_time, played_at
