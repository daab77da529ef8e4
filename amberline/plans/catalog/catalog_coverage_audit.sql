SELECT entity_id,
       CASE WHEN entity_id NOT IN (SELECT entity_id FROM entities) THEN 'unlisted'
            WHEN count(api_name) = 0 THEN 'unnamed' WHEN count(zone_id) = 0 THEN 'no_zone'
            WHEN count(request_id) = 0 THEN 'silent' ELSE 'ok' END AS status,
       count(DISTINCT zone_id) AS zone_count, count(DISTINCT request_id) AS requests,
       min(ts) AS first_request_at, max(ts) AS last_request_at
FROM (SELECT * FROM log UNION ALL BY NAME SELECT * FROM entities UNION ALL BY NAME SELECT * FROM zones)
WHERE entity_id IS NOT NULL
GROUP BY entity_id
