WITH filled AS (
    UNPIVOT (SELECT 'dim_albums' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM dim_albums) ON * EXCLUDE (table_name, row_count)
), filled_artists AS (
    UNPIVOT (SELECT 'dim_artists' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM dim_artists) ON * EXCLUDE (table_name, row_count)
), filled_tracks AS (
    UNPIVOT (SELECT 'dim_tracks' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM dim_tracks) ON * EXCLUDE (table_name, row_count)
), filled_plays AS (
    UNPIVOT (SELECT 'fct_plays' AS table_name, count(*) AS row_count, count(COLUMNS(*))
             FROM fct_plays) ON * EXCLUDE (table_name, row_count)
)
SELECT c.table_name, column_name, ordinal_position AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       row_count, row_count - value AS null_count
FROM (FROM filled UNION ALL FROM filled_artists
      UNION ALL FROM filled_tracks UNION ALL FROM filled_plays) f
JOIN information_schema.columns c ON c.table_name = f.table_name AND c.column_name = f.name
