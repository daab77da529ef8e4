WITH failures AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY entity_id ORDER BY ts) > INTERVAL 5 MINUTE AS after_pause
    FROM log WHERE is_error AND entity_id IS NOT NULL AND ts IS NOT NULL
)
SELECT entity_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors, max(latency_us) AS max_latency_us
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY entity_id ORDER BY ts) AS burst FROM failures)
GROUP BY entity_id, burst
HAVING count(*) >= 3
