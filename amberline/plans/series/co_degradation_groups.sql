WITH RECURSIVE red AS (
    SELECT entity_id, ts, count(*) OVER (PARTITION BY entity_id) AS size
    FROM minute_points WHERE metric = 'avg' AND usable AND value > 2000005
),
links AS (
    SELECT a.entity_id AS source, b.entity_id AS target
    FROM red a JOIN red b USING (ts)
    GROUP BY 1, 2, a.size, b.size
    HAVING count(*) >= 5 AND 3 * count(*) >= a.size + b.size
),
reach AS (
    SELECT entity_id, entity_id AS reached FROM red
    UNION
    SELECT target, reached FROM reach JOIN links ON source = entity_id WHERE reached < target
),
labels AS (SELECT entity_id, min(reached) AS group_id FROM reach GROUP BY entity_id)
SELECT entity_id, group_id, group_endpoints, group_red_minutes
FROM labels JOIN (
    SELECT group_id, count(DISTINCT entity_id) AS group_endpoints, count(DISTINCT ts) AS group_red_minutes
    FROM labels JOIN red USING (entity_id) GROUP BY group_id
) USING (group_id)
