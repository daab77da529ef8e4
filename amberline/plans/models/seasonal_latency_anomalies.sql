WITH minutes AS (
    SELECT entity_id, minute, day, hour(minute + INTERVAL 7 HOUR) AS local_hour, avg(latency_us) / 1000 AS mean_ms
    FROM log WHERE entity_id IS NOT NULL AND ts IS NOT NULL AND latency_us >= 0
    GROUP BY entity_id, minute, day
),
usual AS (
    SELECT entity_id, local_hour, median(mean_ms) AS expected, mad(mean_ms) AS spread
    FROM minutes WHERE day < DATE '2024-09-08'
    GROUP BY GROUPING SETS ((entity_id, local_hour), (entity_id))
    HAVING count(*) >= 10
)
SELECT m.entity_id, minute AS minute_start, mean_ms, coalesce(hourly.expected, overall.expected) AS expected_ms,
       coalesce(hourly.spread, overall.spread) AS spread_ms,
       (mean_ms - expected_ms) / (1.4826 * nullif(spread_ms, 0)) AS score, coalesce(score > 3.5, false) AS anomaly
FROM minutes m
JOIN usual overall ON overall.entity_id = m.entity_id AND overall.local_hour IS NULL
LEFT JOIN usual hourly ON hourly.entity_id = m.entity_id AND hourly.local_hour = m.local_hour
WHERE day >= DATE '2024-09-08'
