SELECT page_id, listener_id,
       max(max(played_at)) OVER (PARTITION BY listener_id ORDER BY fetched_at, page_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_until,
       min(played_at) AS resumed_at
FROM elements JOIN play_times USING (raw_time)
GROUP BY page_id, listener_id, fetched_at, page_size
QUALIFY page_size >= 50 AND resumed_at > seen_until
