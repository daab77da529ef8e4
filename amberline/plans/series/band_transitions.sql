WITH banded AS (SELECT * FROM minute_points WHERE metric = 'avg' AND band IS NOT NULL)
SELECT a.api_name, a.band AS from_band, b.band AS to_band, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.api_name, a.band) AS probability
FROM banded a JOIN banded b ON b.entity_id = a.entity_id AND b.ts = a.ts + INTERVAL 60 SECOND
WHERE a.api_name IS NOT NULL
GROUP BY 1, 2, 3
