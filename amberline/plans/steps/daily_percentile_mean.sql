SELECT day, api_name, avg(ms) AS percentile_90
FROM daily_points
WHERE api_name IS NOT NULL AND metric = 'p90'
GROUP BY ALL
