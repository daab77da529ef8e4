SELECT metric,
       CAST(dense_rank() OVER (PARTITION BY metric ORDER BY api_name NULLS LAST, entity_id) AS INT) AS series_rank,
       api_name, entity_id, ts, value, fetched_at
FROM fetches
WHERE resolution = '1d'
QUALIFY series_rank <= 700
