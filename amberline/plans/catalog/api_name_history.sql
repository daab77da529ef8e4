WITH sightings AS (
    SELECT entity_id, fetched_at, min(api_name) AS name,
           name IS DISTINCT FROM lag(min(api_name)) OVER (PARTITION BY entity_id ORDER BY fetched_at) AS is_new
    FROM fetches WHERE api_name IS NOT NULL GROUP BY entity_id, fetched_at
)
SELECT entity_id, CAST(version AS INT) AS version, name AS api_name, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY entity_id ORDER BY version) AS valid_to, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY entity_id ORDER BY fetched_at) AS version
      FROM sightings)
GROUP BY entity_id, version, name
