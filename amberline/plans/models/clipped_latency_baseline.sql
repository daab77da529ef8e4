WITH RECURSIVE passes AS (
    SELECT entity_id, count(*) AS total, 0 AS number, list(latency_us) AS remaining
    FROM log WHERE entity_id IS NOT NULL AND latency_us >= 0 GROUP BY entity_id
    UNION ALL
    SELECT entity_id, total, number + 1, list_filter(remaining, lambda us: abs(us - mean) <= 3.5 * sd) AS next
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS sd FROM passes)
    WHERE number < 10 AND len(next) < len(remaining)
)
SELECT entity_id, total AS requests, len(remaining) AS kept, number AS rounds,
       list_avg(remaining) / 1000 AS mean_ms, list_stddev_pop(remaining) / 1000 AS stddev_ms
FROM passes
QUALIFY number = max(number) OVER (PARTITION BY entity_id)
