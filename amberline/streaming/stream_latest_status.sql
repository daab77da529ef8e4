SELECT metric, entity_id, api_name, ts, fetched_at, value / 1000 AS latency_ms,
       CASE WHEN ms < 1000 THEN 'green' WHEN ms > 2000 THEN 'red'
            WHEN ms NOT IN (1000, 2000) THEN 'yellow' END AS band
FROM (SELECT *, round_even(value / 1000 * 100, 0) / 100 AS ms
      FROM fetches WHERE resolution = '1m' AND isfinite(value))
QUALIFY row_number() OVER (PARTITION BY metric, entity_id ORDER BY ts DESC, fetched_at DESC) = 1
