SELECT unnest(['p50', 'p70', 'p90', 'count', 'error_rate']) AS metric, entity_id, api_name,
       day - INTERVAL 7 HOUR AS ts,
       unnest([quantile_cont(latency_us, 0.5), quantile_cont(latency_us, 0.7), quantile_cont(latency_us, 0.9),
               count(*), 100.0 * count(*) FILTER (is_error) / count(*)]) AS value
FROM log LEFT JOIN entities USING (entity_id)
WHERE entity_id IS NOT NULL AND day IS NOT NULL
GROUP BY entity_id, api_name, day
