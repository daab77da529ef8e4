SELECT metric, entity_id, ts, fetched_at,
       CASE WHEN isfinite(value) THEN round_even(value / 1000 * 100, 0) / 100 END AS latency_ms,
       CASE WHEN latency_ms < 1000 THEN 'green' WHEN latency_ms > 2000 THEN 'red'
            WHEN latency_ms NOT IN (1000, 2000) THEN 'yellow' END AS band
FROM fetches
WHERE resolution = '1m'
