SELECT metric, entity_id, ts, fetched_at,
       CASE WHEN isfinite(value) THEN round_even(value / 1000 * 100, 0) / 100 END AS latency_ms
FROM fetches
WHERE resolution = '1m'
