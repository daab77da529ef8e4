SELECT metric, api_name, band, count(*) AS minutes
FROM minute_points
WHERE api_name IS NOT NULL AND band IS NOT NULL
GROUP BY ALL
