SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
                                       ELSE 'all' END AS grain,
       coalesce(day, month, year) AS period_start,
       count(DISTINCT play_id) AS plays, count(DISTINCT track_id) AS tracks,
       count(DISTINCT album_id) AS albums, count(DISTINCT artist_id) AS artists
FROM (SELECT *, played_at::DATE AS day, date_trunc('month', played_at)::DATE AS month,
             date_trunc('year', played_at)::DATE AS year
      FROM fct_plays WHERE played_at IS NOT NULL)
GROUP BY ROLLUP (year, month, day)
