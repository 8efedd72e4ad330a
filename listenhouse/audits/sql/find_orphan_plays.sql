SELECT table_name, record_id AS missing_id, count(DISTINCT play_id) AS plays,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM (SELECT play_id, played_at, unnest(['dim_tracks', 'dim_albums', 'dim_artists']) AS table_name,
             unnest([track_id, album_id, artist_id]) AS record_id
      FROM fct_plays)
ANTI JOIN stored_ids USING (table_name, record_id)
WHERE record_id IS NOT NULL
GROUP BY table_name, record_id
