SELECT * EXCLUDE (resolution)
FROM fetches
WHERE resolution = '1m' AND metric = 'p95'
  AND ts >= TIMESTAMP '2024-09-07 17:00:00' AND ts < TIMESTAMP '2024-09-08 17:00:00'
  AND entity_id IN (SELECT entity_id FROM zones WHERE zone_id = 'main')
