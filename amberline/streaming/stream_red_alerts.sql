WITH tail AS (SELECT entity_id, ts, band FROM minute_points WHERE metric = 'p95' AND band IN ('red', 'green')),
turns AS (
    SELECT a.*
    FROM tail a
    JOIN tail b ON b.entity_id = a.entity_id AND b.band = a.band AND b.ts = a.ts - INTERVAL 60 SECOND
    JOIN tail c ON c.entity_id = a.entity_id AND c.band = a.band AND c.ts = a.ts - INTERVAL 120 SECOND
    QUALIFY a.band <> lag(a.band, 1, 'green') OVER (PARTITION BY a.entity_id ORDER BY a.ts)
),
alerts AS (
    SELECT entity_id, ts AS opened_at, lead(ts) OVER (PARTITION BY entity_id ORDER BY ts) AS closed_at
    FROM turns QUALIFY band = 'red'
)
SELECT entity_id, opened_at, closed_at, count(*) AS red_points
FROM alerts JOIN tail USING (entity_id)
WHERE band = 'red' AND ts >= opened_at AND coalesce(ts < closed_at, true)
GROUP BY ALL
