SELECT track_id, played_at, count(DISTINCT play_id) AS id_count, min(play_id) AS least_play_id,
       max(play_id) AS greatest_play_id
FROM fct_plays WHERE track_id IS NOT NULL AND played_at IS NOT NULL
GROUP BY track_id, played_at HAVING id_count > 1
