SELECT day, api_name,
       avg(ms) FILTER (metric = 'p50') AS percentile_50,
       avg(ms) FILTER (metric = 'p70') AS percentile_70,
       avg(ms) FILTER (metric = 'p90') AS percentile_90,
       avg(value) FILTER (usable AND metric = 'error_rate') AS error_rate,
       CAST(trunc(sum(if(usable, value, 0)) FILTER (metric = 'count')) AS BIGINT) AS total_request
FROM daily_points
WHERE api_name IS NOT NULL
GROUP BY day, api_name
HAVING bool_or(metric IN ('p50', 'p70', 'p90'))
