SELECT track_id, count(*) AS judged, count(*) FILTER (gap < duration_ms::HUGEINT * 500) AS skipped,
       skipped / judged AS skip_rate
FROM (SELECT track_id, epoch_us(lead(played_at) OVER in_order) - epoch_us(played_at) AS gap
      FROM session_listens
      WINDOW in_order AS (PARTITION BY listener_id, session_number ORDER BY played_at, track_id))
JOIN current_features USING (track_id)
WHERE gap IS NOT NULL AND duration_ms > 0
GROUP BY track_id
