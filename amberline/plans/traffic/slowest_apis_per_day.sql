WITH ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY p90_ms DESC, api_name) AS INT) AS place
    FROM (SELECT day, api_name, round(quantile_cont(latency_us / 1000, 0.9), 4) AS p90_ms, count(*) AS requests
          FROM named_log WHERE ts IS NOT NULL AND latency_us >= 0
          GROUP BY day, api_name HAVING count(*) >= 20)
)
SELECT r.day, r.place, r.api_name, r.p90_ms, r.requests, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.api_name = r.api_name AND p.day = r.day - 1
WHERE r.place <= 10
