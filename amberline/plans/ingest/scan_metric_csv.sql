SELECT export_id, metric, resolution, metric_id, entity_id, api_name, ts, value
FROM export_records
WHERE complete AND fits AND readable AND entity_id IS NOT NULL AND ts IS NOT NULL
