WITH minutes AS (
    SELECT spec_id, series_cap, api_name, round_even(avg(latency_us) / 1000 * 100, 0) / 100 AS ms,
           dense_rank() OVER (PARTITION BY spec_id ORDER BY api_name NULLS LAST, entity_id) AS place
    FROM spec_log LEFT JOIN entities USING (entity_id)
    WHERE latency_us IS NOT NULL
    GROUP BY spec_id, series_cap, api_name, entity_id, minute
)
SELECT spec_id, api_name,
       count(*) FILTER (band = 'green') AS green, count(*) FILTER (band = 'yellow') AS yellow,
       count(*) FILTER (band = 'red') AS red
FROM (SELECT *, CASE WHEN ms < 1000 THEN 'green' WHEN ms > 2000 THEN 'red' ELSE 'yellow' END AS band
      FROM minutes WHERE ms NOT IN (1000, 2000))
WHERE api_name IS NOT NULL AND (series_cap IS NULL OR place <= series_cap)
GROUP BY spec_id, api_name
