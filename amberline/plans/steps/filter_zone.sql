SELECT request_id, ts, entity_id, latency_us, is_error, received_at
FROM log
WHERE entity_id IN (SELECT entity_id FROM zones WHERE zone_id = 'main')
