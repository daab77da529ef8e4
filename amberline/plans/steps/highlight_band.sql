SELECT day, api_name, metric, avg(ms) AS latency_ms,
       CASE WHEN latency_ms BETWEEN 0 AND 999 THEN 'green' WHEN latency_ms BETWEEN 1000 AND 1999 THEN 'yellow'
            WHEN latency_ms > 1999 THEN 'red' END AS highlight,
       CASE WHEN latency_ms < 1000 THEN 'green' WHEN latency_ms > 2000 THEN 'red'
            WHEN latency_ms NOT IN (1000, 2000) THEN 'yellow' END AS band
FROM daily_points
WHERE metric IN ('p50', 'p70', 'p90') AND api_name IS NOT NULL
GROUP BY day, api_name, metric
