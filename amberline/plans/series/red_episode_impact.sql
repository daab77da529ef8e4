SELECT e.entity_id, started_at, ended_at,
       count(*) FILTER (ts >= started_at) AS requests, count(*) FILTER (ts >= started_at AND is_error) AS errors,
       max(latency_us) FILTER (ts >= started_at) AS max_latency_us,
       count(*) FILTER (ts < started_at) AS requests_before,
       count(*) FILTER (ts < started_at AND is_error) AS errors_before
FROM episodes e
LEFT JOIN log ON log.entity_id = e.entity_id AND ts >= started_at - INTERVAL 30 MINUTE AND ts < ended_at
GROUP BY 1, 2, 3
