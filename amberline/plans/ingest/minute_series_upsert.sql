SELECT * EXCLUDE (resolution), min(fetched_at) OVER point AS first_fetched_at
FROM fetches
WHERE resolution = '1m'
WINDOW point AS (PARTITION BY metric, entity_id, ts)
QUALIFY row_number() OVER (point ORDER BY fetched_at DESC) = 1
