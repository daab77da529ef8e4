WITH minutes AS (
    SELECT api_name, round_even(avg(latency_us) / 1000 * 100, 0) / 100 AS ms
    FROM named_log
    WHERE day = DATE '2024-09-08' AND entity_id IN (SELECT entity_id FROM zones WHERE zone_id = 'main')
    GROUP BY api_name, entity_id, minute
)
SELECT api_name, count(*) FILTER (band = 'green') AS green, count(*) FILTER (band = 'yellow') AS yellow,
       count(*) FILTER (band = 'red') AS red
FROM (SELECT *, CASE WHEN ms < 1000 THEN 'green' WHEN ms > 2000 THEN 'red' ELSE 'yellow' END AS band
      FROM minutes WHERE ms NOT IN (1000, 2000))
GROUP BY api_name
