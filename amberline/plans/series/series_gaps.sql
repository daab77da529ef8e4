SELECT metric, entity_id, lag(ts) OVER w AS last_seen_at, ts AS next_seen_at,
       (epoch_us(ts) - epoch_us(last_seen_at)) // 60000000 - 1 AS missing_minutes,
       place - lag(place) OVER w - 1 AS blank_points
FROM (SELECT *, row_number() OVER (PARTITION BY metric, entity_id ORDER BY ts) AS place FROM minute_points)
WHERE usable
WINDOW w AS (PARTITION BY metric, entity_id ORDER BY ts)
QUALIFY missing_minutes >= 1
