WITH calls AS (
    SELECT DISTINCT request_id, entity_id, day, ts, ts + to_microseconds(latency_us) AS ended_at
    FROM log WHERE entity_id IS NOT NULL AND ts IS NOT NULL AND latency_us > 0
),
begun AS (SELECT *, count(*) OVER (PARTITION BY entity_id ORDER BY ts) AS n FROM calls),
ended AS (
    SELECT DISTINCT entity_id, ended_at, count(*) OVER (PARTITION BY entity_id ORDER BY ended_at) AS n FROM calls
)
SELECT entity_id, day, count(*) AS requests, max(in_flight) AS peak_in_flight,
       first(ts ORDER BY in_flight DESC, ts) AS peak_at
FROM (SELECT b.entity_id, b.day, b.ts, b.n - coalesce(e.n, 0) AS in_flight
      FROM begun b ASOF LEFT JOIN ended e ON e.entity_id = b.entity_id AND b.ts >= e.ended_at)
GROUP BY entity_id, day
