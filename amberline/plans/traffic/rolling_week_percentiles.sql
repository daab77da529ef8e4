WITH timed AS (SELECT *, latency_us / 1000 AS ms FROM named_log WHERE ts IS NOT NULL AND latency_us >= 0)
SELECT d.api_name, d.day, count(*) AS requests, count(DISTINCT t.day) AS active_days,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.7) AS p70_ms,
       quantile_cont(ms, 0.9) AS p90_ms
FROM (SELECT DISTINCT api_name, day FROM timed) d
JOIN timed t ON t.api_name = d.api_name AND t.day BETWEEN d.day - 6 AND d.day
GROUP BY 1, 2
