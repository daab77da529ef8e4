WITH RECURSIVE borne AS (SELECT entity_id, api_name FROM entities UNION SELECT entity_id, api_name FROM fetches),
stars AS (
    SELECT entity_id AS source, min(entity_id) OVER (PARTITION BY api_name) AS target
    FROM borne WHERE api_name IS NOT NULL
),
links AS (SELECT source, target FROM stars UNION SELECT target, source FROM stars),
reach AS (
    SELECT entity_id, entity_id AS reached FROM borne
    UNION
    SELECT target, reached FROM reach JOIN links ON source = entity_id WHERE reached < target
),
labels AS (SELECT entity_id, min(reached) AS group_id FROM reach GROUP BY entity_id)
SELECT entity_id, group_id, group_endpoints, group_names
FROM labels JOIN (
    SELECT group_id, count(DISTINCT entity_id) AS group_endpoints, count(DISTINCT api_name) AS group_names
    FROM labels JOIN borne USING (entity_id) GROUP BY group_id
) USING (group_id)
