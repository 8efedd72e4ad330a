SELECT played_at::DATE AS play_date, count(*) AS plays, avg(danceability) AS mean_danceability,
       avg(energy) AS mean_energy, avg(valence) AS mean_valence,
       sum(sum(valence)) OVER week / sum(count(valence)) OVER week AS week_valence
FROM (SELECT DISTINCT * FROM fct_plays WHERE played_at IS NOT NULL)
LEFT JOIN (SELECT track_id,
                  max(danceability) FILTER (danceability BETWEEN 0 AND 1) AS danceability,
                  max(energy) FILTER (energy BETWEEN 0 AND 1) AS energy,
                  max(valence) FILTER (valence BETWEEN 0 AND 1) AS valence
           FROM dim_tracks GROUP BY track_id) USING (track_id)
GROUP BY play_date
WINDOW week AS (ORDER BY play_date RANGE INTERVAL 6 DAY PRECEDING)
