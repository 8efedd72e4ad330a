WITH
-- Every element of every page, and the items: the elements that have a track.
elements AS (
    SELECT page_id, listener_id, fetched_at, page_size, position::INT AS position,
           item.played_at AS raw_time, item.track AS track
    FROM (SELECT page_id, listener_id, fetched_at, len(items) AS page_size,
                 generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item
          FROM history_pages)
),
-- The texts that name a real time, and those that name a real release date.
play_times AS (
    SELECT raw_time, try_strptime(upper(raw_time), '%Y-%m-%dT%H:%M:%S.%fZ') AS played_at
    FROM (SELECT raw_time FROM elements UNION SELECT played_at FROM staged_plays)
    WHERE regexp_full_match(raw_time, '\d{4}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?\.\d{1,6}[Zz]')
      AND raw_time NOT LIKE '0000%' AND played_at IS NOT NULL
),
release_dates AS (
    SELECT raw_date,
           try_cast(array_to_string(string_split(raw_date || '-1-1', '-')[1:3], '-') AS DATE)
               AS release_date
    FROM (SELECT track.album.release_date AS raw_date FROM elements
          UNION SELECT release_date FROM staged_albums)
    WHERE regexp_full_match(raw_date, '\d{4}(-\d\d?){0,2}')
      AND raw_date NOT LIKE '0000%' AND release_date IS NOT NULL
),
items AS (
    SELECT elements.*, played_at, fetched_at::DATE AS load_date,
           md5(coalesce(track.id, 'None') || '-' || coalesce(raw_time, 'None')) AS play_id,
           track.id AS track_id, track.album AS album, track.album.artists[1] AS artist
    FROM elements LEFT JOIN play_times USING (raw_time)
    WHERE track IS NOT NULL
),
listens AS (
    SELECT DISTINCT listener_id, played_at, track_id
    FROM items WHERE played_at IS NOT NULL AND track_id IS NOT NULL
),
artist_listens AS (
    SELECT DISTINCT listener_id, played_at, artist.id AS artist_id
    FROM items WHERE played_at IS NOT NULL AND artist.id IS NOT NULL
),
session_listens AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS session_number
    FROM (SELECT *, coalesce(played_at > lag(played_at) OVER in_order + INTERVAL 30 MINUTE, true)
                        AS opens
          FROM listens WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, track_id))
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, track_id)
),
latest_lookups AS (
    SELECT id AS track_id, * EXCLUDE (id, loudness) FROM audio_features WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, lookup_id DESC) = 1
),
current_features AS (SELECT * EXCLUDE (lookup_id, fetched_at) FROM latest_lookups),
-- The ids of all four tables: as stored, as staged, and as offered by the pages.
stored_ids AS (
    SELECT 'dim_albums' AS table_name, album_id AS record_id FROM dim_albums
    UNION ALL SELECT 'dim_artists', artist_id FROM dim_artists
    UNION ALL SELECT 'dim_tracks', track_id FROM dim_tracks
    UNION ALL SELECT 'fct_plays', play_id FROM fct_plays
),
staged_ids AS (
    SELECT 'dim_albums' AS table_name, album_id AS record_id, load_date,
           s.release_date IS NULL OR s.release_date IN (SELECT raw_date FROM release_dates)
               AS accepted
    FROM staged_albums s
    UNION ALL SELECT 'dim_artists', artist_id, load_date, true FROM staged_artists
    UNION ALL SELECT 'dim_tracks', track_id, load_date, true FROM staged_tracks
    UNION ALL SELECT 'fct_plays', play_id, load_date,
                     s.played_at IS NULL OR s.played_at IN (SELECT raw_time FROM play_times)
    FROM staged_plays s
),
landed_ids AS (
    SELECT 'dim_albums' AS table_name, album.id AS record_id FROM items
    WHERE album IS NOT NULL
      AND (album.release_date IS NULL OR album.release_date IN (SELECT raw_date FROM release_dates))
    UNION SELECT 'dim_artists', artist.id FROM items WHERE artist IS NOT NULL
    UNION SELECT 'dim_tracks', track_id FROM items
    UNION SELECT 'fct_plays', play_id FROM items WHERE raw_time IS NULL OR played_at IS NOT NULL
),
table_names AS (
    SELECT unnest(['dim_albums', 'dim_artists', 'dim_tracks', 'fct_plays']) AS table_name
),
-- Each response once, with its body only if that is JSON.
responses AS (
    SELECT *, CASE WHEN json_type(document, '$.items') = 'ARRAY' THEN 'readable'
                   WHEN json_type(document, '$.error') <> 'NULL' THEN 'refused'
                   ELSE 'broken' END AS status
    FROM (SELECT DISTINCT response_id, fetched_at, if(json_valid(body), body, NULL) AS document
          FROM history_responses)
)
