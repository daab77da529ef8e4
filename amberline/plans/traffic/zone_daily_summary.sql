SELECT zone_id, day, count(*) AS requests, count(DISTINCT entity_id) AS endpoints,
       100.0 * count(*) FILTER (is_error) / count(*) AS error_rate, avg(ms) AS avg_ms,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.7) AS p70_ms,
       quantile_cont(ms, 0.9) AS p90_ms
FROM (SELECT *, if(latency_us >= 0, latency_us / 1000, NULL) AS ms FROM log) JOIN members USING (entity_id)
WHERE ts IS NOT NULL
GROUP BY zone_id, day
