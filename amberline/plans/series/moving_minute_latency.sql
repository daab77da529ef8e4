SELECT metric, entity_id, ts, count(*) OVER w AS points, avg(value / 1000) OVER w AS mean_ms,
       max(value / 1000) OVER w AS max_ms, count(*) FILTER (value > 2000005) OVER w AS red_points
FROM minute_points
WHERE usable
WINDOW w AS (PARTITION BY metric, entity_id ORDER BY epoch_us(ts) RANGE 899999999 PRECEDING)
