SELECT day, api_name, avg(value) FILTER (usable) AS error_rate
FROM daily_points
WHERE api_name IS NOT NULL AND metric = 'error_rate'
GROUP BY ALL
