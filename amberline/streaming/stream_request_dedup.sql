SELECT DISTINCT request_id, ts, day, entity_id, api_name, latency_us, is_error, received_at
FROM log LEFT JOIN entities USING (entity_id)
