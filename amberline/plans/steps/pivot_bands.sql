SELECT metric, api_name,
       count(*) FILTER (band = 'green') AS green, count(*) FILTER (band = 'yellow') AS yellow,
       count(*) FILTER (band = 'red') AS red
FROM minute_points
WHERE api_name IS NOT NULL AND band IS NOT NULL
GROUP BY ALL
