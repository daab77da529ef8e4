SELECT metric,
       row_number() OVER (PARTITION BY metric ORDER BY api_name NULLS LAST, entity_id, ts, fetched_at) AS row_no,
       api_name, entity_id, ts, value, fetched_at
FROM fetches
WHERE resolution = '1m'
