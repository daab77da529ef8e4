WITH timed AS (SELECT *, latency_us / 1000 AS ms FROM named_log WHERE ts IS NOT NULL AND latency_us >= 0),
averaged AS (
    SELECT day, api_name, avg(p90) AS mean_endpoint_p90_ms
    FROM (SELECT day, api_name, quantile_cont(ms, 0.9) AS p90 FROM timed GROUP BY day, api_name, entity_id)
    GROUP BY day, api_name
)
SELECT day, api_name, count(*) AS requests, count(DISTINCT entity_id) AS endpoints,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.7) AS p70_ms,
       quantile_cont(ms, 0.9) AS p90_ms, mean_endpoint_p90_ms
FROM timed JOIN averaged USING (day, api_name)
GROUP BY day, api_name, mean_endpoint_p90_ms
