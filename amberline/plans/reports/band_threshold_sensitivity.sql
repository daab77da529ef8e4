SELECT api_name, yellow_ms, 2 * yellow_ms AS red_ms, count(*) FILTER (ms < yellow_ms) AS green,
       count(*) FILTER (ms > yellow_ms AND ms < 2 * yellow_ms) AS yellow, count(*) FILTER (ms > 2 * yellow_ms) AS red
FROM (SELECT *, CAST(unnest([500, 750, 1000, 1500, 2000]) AS DOUBLE) AS yellow_ms FROM minute_points)
WHERE metric = 'avg' AND usable AND api_name IS NOT NULL
GROUP BY api_name, yellow_ms
