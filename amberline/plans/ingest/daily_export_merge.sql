WITH incoming AS (
    SELECT * FROM export_records
    WHERE resolution = '1d' AND complete AND fits AND readable AND entity_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY metric, entity_id, ts
        ORDER BY fetched_at DESC, export_id DESC, value DESC NULLS LAST, api_name DESC NULLS LAST) = 1
)
SELECT metric, entity_id, if(i.fetched_at > s.fetched_at OR s.ts IS NULL, i.api_name, s.api_name) AS api_name,
       ts, if(i.fetched_at > s.fetched_at OR s.ts IS NULL, i.value, s.value) AS value,
       greatest(i.fetched_at, s.fetched_at) AS fetched_at,
       CASE WHEN s.ts IS NULL THEN 'inserted' WHEN i.fetched_at > s.fetched_at THEN 'updated'
            ELSE 'kept' END AS action
FROM daily_points s FULL JOIN incoming i USING (metric, entity_id, ts)
