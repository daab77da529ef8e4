SELECT entity_id, minute AS ts, quantile_cont(latency_us, 0.5) AS p50_us,
       quantile_cont(latency_us, 0.75) AS p75_us, quantile_cont(latency_us, 0.95) AS p95_us
FROM log
WHERE entity_id IS NOT NULL AND log.ts IS NOT NULL AND latency_us IS NOT NULL
GROUP BY entity_id, minute
