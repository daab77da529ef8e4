WITH measured AS (
    SELECT spec_id, series_cap, '1m' AS resolution, entity_id, minute AS ts,
           unnest(['avg', 'p50', 'p75', 'p95']) AS metric,
           unnest(list_prepend(avg(latency_us), quantile_cont(latency_us, [0.5, 0.75, 0.95]))) AS value
    FROM spec_log WHERE latency_us IS NOT NULL GROUP BY spec_id, series_cap, entity_id, minute
    UNION ALL
    SELECT spec_id, series_cap, '1d', entity_id, timezone('UTC', timezone(known_tz, CAST(local_day AS TIMESTAMP))),
           unnest(['p50', 'p70', 'p90', 'count', 'error_rate']),
           unnest([quantile_cont(latency_us, 0.5), quantile_cont(latency_us, 0.7), quantile_cont(latency_us, 0.9),
                   count(*), 100.0 * count(*) FILTER (is_error) / count(*)])
    FROM (SELECT *, CAST(timezone(known_tz, timezone('UTC', ts)) AS DATE) AS local_day FROM spec_log)
    GROUP BY spec_id, series_cap, entity_id, known_tz, local_day
)
SELECT spec_id, resolution, metric, entity_id, api_name, ts, value
FROM measured LEFT JOIN entities USING (entity_id)
WHERE value IS NOT NULL
QUALIFY series_cap IS NULL OR series_cap >= dense_rank()
    OVER (PARTITION BY spec_id, resolution, metric ORDER BY api_name NULLS LAST, entity_id)
