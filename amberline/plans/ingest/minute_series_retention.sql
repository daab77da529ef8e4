SELECT metric, entity_id, if(day < DATE '2024-09-05', date_trunc('hour', ts), ts) AS ts,
       if(day < DATE '2024-09-05', '1h', '1m') AS resolution,
       count(*) AS points, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
       count(*) FILTER (band = 'green') AS green, count(*) FILTER (band = 'yellow') AS yellow,
       count(*) FILTER (band = 'red') AS red
FROM minute_points
WHERE usable
GROUP BY 1, 2, 3, 4
