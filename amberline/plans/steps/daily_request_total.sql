SELECT day, api_name, CAST(trunc(coalesce(sum(value) FILTER (usable), 0)) AS BIGINT) AS total_request
FROM daily_points
WHERE api_name IS NOT NULL AND metric = 'count'
GROUP BY ALL
