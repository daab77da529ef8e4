SELECT entity_id, minute AS ts, avg(latency_us) AS avg_us
FROM log
WHERE entity_id IS NOT NULL AND log.ts IS NOT NULL AND latency_us IS NOT NULL
GROUP BY entity_id, minute
