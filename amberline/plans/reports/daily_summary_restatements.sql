WITH editions AS (
    SELECT *, CAST(ts + INTERVAL 7 HOUR AS DATE) AS day, CASE WHEN isfinite(value) THEN value END AS known
    FROM fetches, (VALUES (true), (false)) AS edition(published)
    WHERE resolution = '1d' AND metric IN ('p50', 'p70', 'p90', 'count', 'error_rate')
      AND (NOT published OR CAST(fetched_at + INTERVAL 7 HOUR AS DATE) <= CAST(ts + INTERVAL 7 HOUR AS DATE) + 1)
    QUALIFY row_number() OVER (PARTITION BY published, metric, entity_id, ts ORDER BY fetched_at DESC) = 1
),
cells AS (
    SELECT published, day, api_name, metric,
           CASE metric WHEN 'count' THEN trunc(coalesce(sum(known), 0)) WHEN 'error_rate' THEN avg(known)
                ELSE avg(round_even(known / 1000 * 100, 0) / 100) END AS figure
    FROM editions WHERE api_name IS NOT NULL GROUP BY published, day, api_name, metric
)
SELECT day, api_name, metric,
       CASE WHEN a.published IS NULL THEN 'added' WHEN b.published IS NULL THEN 'removed'
            WHEN (a.figure IS NULL) <> (b.figure IS NULL) OR abs(a.figure - b.figure) > 0.00001 THEN 'changed'
       END AS change,
       a.figure AS published_value, b.figure AS current_value
FROM (FROM cells WHERE published) a FULL JOIN (FROM cells WHERE NOT published) b USING (day, api_name, metric)
WHERE change IS NOT NULL
