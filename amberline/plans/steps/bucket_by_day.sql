SELECT entity_id, day, min(log.ts) AS first_request_at, max(log.ts) AS last_request_at,
       day - INTERVAL 7 HOUR AS ts
FROM log
WHERE entity_id IS NOT NULL AND log.ts IS NOT NULL
GROUP BY entity_id, day
