SELECT s.release_date AS raw_date, d.release_date,
       CASE WHEN s.release_date IS NULL THEN 'missing' WHEN d.release_date IS NULL THEN 'bad'
            ELSE ['year', 'month', 'day'][len(string_split(s.release_date, '-'))] END
           AS date_precision,
       count(*) AS row_count
FROM staged_albums s LEFT JOIN release_dates d ON d.raw_date = s.release_date
GROUP BY s.release_date, d.release_date
