SELECT api_name,
       CAST(sum(CAST(band = 'green' AS INT)) FILTER (metric = 'p50') AS BIGINT) AS green_50,
       CAST(sum(CAST(band = 'yellow' AS INT)) FILTER (metric = 'p50') AS BIGINT) AS yellow_50,
       CAST(sum(CAST(band = 'red' AS INT)) FILTER (metric = 'p50') AS BIGINT) AS red_50,
       CAST(sum(CAST(band = 'green' AS INT)) FILTER (metric = 'p75') AS BIGINT) AS green_75,
       CAST(sum(CAST(band = 'yellow' AS INT)) FILTER (metric = 'p75') AS BIGINT) AS yellow_75,
       CAST(sum(CAST(band = 'red' AS INT)) FILTER (metric = 'p75') AS BIGINT) AS red_75,
       CAST(sum(CAST(band = 'green' AS INT)) FILTER (metric = 'p95') AS BIGINT) AS green_95,
       CAST(sum(CAST(band = 'yellow' AS INT)) FILTER (metric = 'p95') AS BIGINT) AS yellow_95,
       CAST(sum(CAST(band = 'red' AS INT)) FILTER (metric = 'p95') AS BIGINT) AS red_95,
       'Date Range: 2024-09-08 - 2024-09-09' AS date_range
FROM export_records
WHERE resolution = '1m' AND metric IN ('p50', 'p75', 'p95') AND fits AND api_name IS NOT NULL
  AND band IS NOT NULL
GROUP BY api_name
