SELECT api_name, count(*) FILTER (band = 'green') AS green, count(*) FILTER (band = 'yellow') AS yellow,
       count(*) FILTER (band = 'red') AS red
FROM export_records
WHERE resolution = '1m' AND metric = 'avg' AND fits AND api_name IS NOT NULL AND band IS NOT NULL
GROUP BY api_name
