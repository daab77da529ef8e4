SELECT day, api_name, metric,
       count(*) FILTER (band = 'green') AS green, count(*) FILTER (band = 'yellow') AS yellow,
       count(*) FILTER (band = 'red') AS red, count(*) FILTER (usable AND band IS NULL) AS on_threshold,
       count(*) FILTER (NOT usable) AS missing, avg(CAST(band = 'red' AS INT)) AS red_share
FROM minute_points
WHERE api_name IS NOT NULL
GROUP BY day, api_name, metric
