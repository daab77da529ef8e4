SELECT metric, api_name, count(*) AS counted, count(DISTINCT entity_id || ts) AS minutes,
       count(entity_id || ts) - count(DISTINCT entity_id || ts) AS repeats,
       count(*) - count(entity_id || ts) AS unverifiable
FROM export_records
WHERE resolution = '1m' AND fits AND api_name IS NOT NULL AND band IS NOT NULL
GROUP BY metric, api_name
