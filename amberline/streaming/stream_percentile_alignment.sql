SELECT entity_id, ts,
       max(value / 1000) FILTER (usable AND metric = 'p50') AS p50_ms,
       max(value / 1000) FILTER (usable AND metric = 'p75') AS p75_ms,
       max(value / 1000) FILTER (usable AND metric = 'p95') AS p95_ms,
       CAST(count(*) AS INT) AS feeds, max(fetched_at) AS last_fetched_at
FROM minute_points
WHERE metric IN ('p50', 'p75', 'p95')
GROUP BY entity_id, ts
