SELECT entity_id, minute AS ts, count(*) AS requests
FROM log
WHERE entity_id IS NOT NULL AND log.ts IS NOT NULL
GROUP BY entity_id, minute
