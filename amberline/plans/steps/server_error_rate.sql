SELECT entity_id, day, 100.0 * count(*) FILTER (is_error) / count(*) AS error_rate
FROM log
WHERE entity_id IS NOT NULL AND log.ts IS NOT NULL
GROUP BY entity_id, day
