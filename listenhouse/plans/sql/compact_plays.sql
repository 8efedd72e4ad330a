SELECT play_date, count(*) AS plays, sum(copies - 1)::BIGINT AS removed_rows
FROM (SELECT min(played_at)::DATE AS play_date, count(*) AS copies FROM fct_plays GROUP BY play_id)
GROUP BY play_date
