SELECT zone_id, CAST(isodow(day) AS INT) AS weekday, CAST(hour(ts + INTERVAL 7 HOUR) AS INT) AS local_hour,
       count(*) FILTER (band = 'green') AS green, count(*) FILTER (band = 'yellow') AS yellow,
       count(*) FILTER (band = 'red') AS red, count(DISTINCT entity_id) FILTER (band = 'red') AS red_endpoints,
       avg(CAST(band = 'red' AS INT)) AS red_share
FROM minute_points JOIN members USING (entity_id)
WHERE metric = 'avg' AND band IS NOT NULL
GROUP BY 1, 2, 3
