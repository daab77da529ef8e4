SELECT metric, entity_id, ts, fetched_at, CAST(ts + INTERVAL 7 HOUR AS DATE) AS day
FROM fetches
WHERE resolution = '1d'
