SELECT day, api_name,
       CAST(row_number() OVER (PARTITION BY day, api_name ORDER BY latency_us DESC, request_id) AS INT) AS place,
       request_id, entity_id, ts, latency_us, is_error
FROM (SELECT DISTINCT * FROM named_log WHERE ts IS NOT NULL AND latency_us >= 0)
QUALIFY place <= 5
