SELECT * EXCLUDE (load_date), count(*) AS copies FROM staged_tracks GROUP BY ALL
