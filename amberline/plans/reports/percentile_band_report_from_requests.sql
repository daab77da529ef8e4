WITH minutes AS (
    SELECT api_name, unnest(['p50', 'p75', 'p95']) AS metric,
           round_even(unnest(quantile_cont(latency_us, [0.5, 0.75, 0.95])) / 1000 * 100, 0) / 100 AS ms
    FROM named_log
    WHERE day = DATE '2024-09-08' AND entity_id IN (SELECT entity_id FROM zones WHERE zone_id = 'main')
    GROUP BY api_name, entity_id, minute
)
SELECT api_name,
       CAST(sum(CAST(band = 'green' AS INT)) FILTER (metric = 'p50') AS BIGINT) AS green_50,
       CAST(sum(CAST(band = 'yellow' AS INT)) FILTER (metric = 'p50') AS BIGINT) AS yellow_50,
       CAST(sum(CAST(band = 'red' AS INT)) FILTER (metric = 'p50') AS BIGINT) AS red_50,
       CAST(sum(CAST(band = 'green' AS INT)) FILTER (metric = 'p75') AS BIGINT) AS green_75,
       CAST(sum(CAST(band = 'yellow' AS INT)) FILTER (metric = 'p75') AS BIGINT) AS yellow_75,
       CAST(sum(CAST(band = 'red' AS INT)) FILTER (metric = 'p75') AS BIGINT) AS red_75,
       CAST(sum(CAST(band = 'green' AS INT)) FILTER (metric = 'p95') AS BIGINT) AS green_95,
       CAST(sum(CAST(band = 'yellow' AS INT)) FILTER (metric = 'p95') AS BIGINT) AS yellow_95,
       CAST(sum(CAST(band = 'red' AS INT)) FILTER (metric = 'p95') AS BIGINT) AS red_95
FROM (SELECT *, CASE WHEN ms < 1000 THEN 'green' WHEN ms > 2000 THEN 'red' ELSE 'yellow' END AS band
      FROM minutes WHERE ms NOT IN (1000, 2000))
GROUP BY api_name
