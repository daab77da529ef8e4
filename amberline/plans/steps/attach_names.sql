SELECT request_id, ts, entity_id, latency_us, is_error, received_at, api_name
FROM log LEFT JOIN entities USING (entity_id)
