SELECT entity_id, day, count(*) AS requests, count(*) FILTER (is_error) AS errors,
       count(*) FILTER (CAST(received_at + INTERVAL 7 HOUR AS DATE) > day) AS late_requests,
       quantile_cont(latency_us / 1000, 0.5) AS p50_ms, quantile_cont(latency_us / 1000, 0.7) AS p70_ms,
       quantile_cont(latency_us / 1000, 0.9) AS p90_ms, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM log WHERE entity_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY entity_id, day
