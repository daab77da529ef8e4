SELECT resolution, metric, api_name, entity_id, ts, value, fetched_at
FROM export_records
WHERE complete AND fits AND readable AND entity_id IS NOT NULL AND ts IS NOT NULL
