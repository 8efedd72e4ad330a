WITH leaving AS (
    SELECT listener_id FROM history_pages GROUP BY listener_id
    ORDER BY count(*) DESC, listener_id LIMIT 1
),
response_items AS (
    SELECT listener_id, unnest(json_extract(document, '$.items[*]')) AS item
    FROM responses JOIN (SELECT DISTINCT response_id, listener_id FROM history_responses)
                   USING (response_id)
    WHERE status = 'readable'
),
erased AS (
    SELECT play_id
    FROM (SELECT listener_id, play_id FROM items
          UNION ALL
          SELECT listener_id, md5(coalesce(item ->> '$.track.id', 'None') || '-'
                                  || coalesce(item ->> '$.played_at', 'None'))
          FROM response_items WHERE json_type(item, '$.track') = 'OBJECT')
    GROUP BY play_id HAVING bool_and(listener_id IN (FROM leaving))
)
SELECT table_name, record_id, count(*) AS removed_rows
FROM (SELECT 'history_pages' AS table_name, page_id::VARCHAR AS record_id
      FROM history_pages SEMI JOIN leaving USING (listener_id)
      UNION ALL SELECT 'history_responses', response_id::VARCHAR
      FROM history_responses SEMI JOIN leaving USING (listener_id)
      UNION ALL SELECT 'staged_plays', play_id FROM staged_plays SEMI JOIN erased USING (play_id)
      UNION ALL SELECT 'fct_plays', play_id FROM fct_plays SEMI JOIN erased USING (play_id))
GROUP BY ALL
