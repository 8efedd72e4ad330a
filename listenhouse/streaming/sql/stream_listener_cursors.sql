SELECT listener_id, count(*) AS pages,
       count(*) FILTER (coalesce(len(p.items), 0) = 0) AS empty_pages,
       max(fetched_at) AS last_fetched_at, max(newest) AS newest_played_at
FROM history_pages p
LEFT JOIN (SELECT page_id, max(played_at) AS newest
           FROM elements JOIN play_times USING (raw_time) GROUP BY page_id) USING (page_id)
GROUP BY listener_id
