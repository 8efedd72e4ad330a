SELECT listener_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS listens
FROM session_listens GROUP BY listener_id, session_number
