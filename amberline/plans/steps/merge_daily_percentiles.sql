SELECT day, api_name,
       avg(ms) FILTER (metric = 'p50') AS percentile_50,
       avg(ms) FILTER (metric = 'p70') AS percentile_70,
       avg(ms) FILTER (metric = 'p90') AS percentile_90
FROM daily_points
WHERE api_name IS NOT NULL AND metric IN ('p50', 'p70', 'p90')
GROUP BY ALL
