SELECT spec_id, CAST(timezone(known_tz, timezone('UTC', ts)) AS DATE) AS day, entity_id,
       count(*) AS requests, 100.0 * count(*) FILTER (is_error) / count(*) AS error_rate,
       quantile_cont(latency_us / 1000, 0.5) AS p50_ms, quantile_cont(latency_us / 1000, 0.7) AS p70_ms,
       quantile_cont(latency_us / 1000, 0.9) AS p90_ms
FROM spec_log
GROUP BY 1, 2, 3
