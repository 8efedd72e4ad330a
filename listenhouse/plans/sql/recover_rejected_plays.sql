WITH parts AS (
    SELECT *, regexp_extract(
                  played_at,
                  '^\s*(\d{4}-\d\d?-\d\d?)[Tt ](\d\d?:\d\d?:\d\d?)(?:\.(\d+))?'
                      || '(?:[Zz]|([+-])([01]\d):([0-5]\d))\s*$',
                  ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS p
    FROM staged_plays
    WHERE play_id NOT IN (SELECT play_id FROM fct_plays)
      AND play_id NOT IN (SELECT record_id FROM staged_ids
                          WHERE table_name = 'fct_plays' AND accepted)
),
mended AS (
    SELECT * REPLACE (
        try_strptime(p.day || ' ' || p.clock || '.' || rpad(p.fraction, 6, '0'),
                     '%Y-%m-%d %H:%M:%S.%f')
            - to_hours((p.sign || '0' || p.hours)::INT)
            - to_minutes((p.sign || '0' || p.minutes)::INT) AS played_at)
    FROM parts WHERE p.day NOT LIKE '0000%'
),
one_per_id AS (
    FROM mended WHERE year(played_at) BETWEEN 1 AND 9999
    QUALIFY row_number() OVER (
        PARTITION BY play_id
        ORDER BY load_date, track_id NULLS FIRST, album_id NULLS FIRST, artist_id NULLS FIRST,
                 played_at) = 1
),
loaded AS (
    SELECT track_id, played_at FROM fct_plays
    UNION ALL
    SELECT track_id, t.played_at
    FROM staged_plays s LEFT JOIN play_times t ON s.played_at = t.raw_time
    WHERE (s.played_at IS NULL OR t.played_at IS NOT NULL)
      AND play_id NOT IN (SELECT play_id FROM fct_plays)
    QUALIFY row_number() OVER (
        PARTITION BY play_id
        ORDER BY load_date, track_id NULLS FIRST, album_id NULLS FIRST, artist_id NULLS FIRST,
                 t.played_at NULLS FIRST) = 1
)
SELECT play_id, track_id, album_id, artist_id, played_at
FROM one_per_id m
WHERE NOT EXISTS (FROM loaded l
                  WHERE l.track_id IS NOT DISTINCT FROM m.track_id AND l.played_at = m.played_at)
QUALIFY row_number() OVER (PARTITION BY track_id, played_at ORDER BY load_date, play_id) = 1
