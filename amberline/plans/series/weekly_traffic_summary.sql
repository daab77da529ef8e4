SELECT c.api_name, CAST(date_trunc('week', c.day) AS DATE) AS week_start,
       CAST(trunc(sum(c.value)) AS BIGINT) AS total_request, count(DISTINCT c.day) AS active_days,
       count(DISTINCT entity_id) AS endpoints,
       sum(c.value * r.value) / nullif(sum(c.value) FILTER (r.usable), 0) AS error_rate
FROM daily_points c
LEFT JOIN (SELECT * FROM daily_points WHERE metric = 'error_rate' AND usable) r USING (entity_id, ts)
WHERE c.metric = 'count' AND c.usable AND c.value >= 0 AND c.api_name IS NOT NULL
GROUP BY 1, 2
