WITH red AS (
    SELECT entity_id, ts, count(*) OVER (PARTITION BY entity_id) AS size
    FROM minute_points WHERE metric = 'avg' AND usable AND value > 2000005
)
SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, a.size AS red_a, b.size AS red_b,
       count(*) AS shared_minutes, count(*) / (a.size + b.size - count(*)) AS similarity
FROM red a JOIN red b ON a.ts = b.ts AND a.entity_id < b.entity_id
GROUP BY 1, 2, 3, 4
HAVING shared_minutes >= 5 AND similarity >= 0.5
