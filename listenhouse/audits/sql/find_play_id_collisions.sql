SELECT play_id, count(DISTINCT listener_id) AS listeners, min(listener_id) AS least_listener_id,
       max(listener_id) AS greatest_listener_id, count(*) AS items
FROM items GROUP BY play_id HAVING listeners > 1
