SELECT unnest(['avg', 'p50', 'p75', 'p95']) AS metric, entity_id, api_name, minute AS ts,
       unnest([avg(latency_us)] || quantile_cont(latency_us, [0.5, 0.75, 0.95])) AS value
FROM log LEFT JOIN entities USING (entity_id)
WHERE entity_id IS NOT NULL AND minute IS NOT NULL AND latency_us IS NOT NULL
GROUP BY entity_id, api_name, minute
