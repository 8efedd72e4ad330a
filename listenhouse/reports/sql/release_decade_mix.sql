SELECT date_trunc('month', played_at)::DATE AS month, decade, count(*) AS plays,
       count(DISTINCT album_id) AS albums,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM (SELECT DISTINCT * FROM fct_plays WHERE played_at IS NOT NULL)
LEFT JOIN (SELECT album_id, (year(min(release_date)) // 10 * 10)::INT AS decade
           FROM dim_albums GROUP BY album_id) USING (album_id)
GROUP BY month, decade
