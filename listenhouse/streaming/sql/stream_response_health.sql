SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (status = 'readable') AS readable,
       count(*) FILTER (status = 'refused') AS refused,
       count(*) FILTER (status = 'broken') AS broken,
       coalesce(sum(json_array_length(document, '$.items')), 0)::BIGINT AS items
FROM responses GROUP BY hour_start
