SELECT request_id, ts, entity_id, latency_us, is_error, received_at
FROM log
WHERE day BETWEEN DATE '2024-08-26' AND DATE '2024-09-10'
