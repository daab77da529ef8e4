WITH days AS (
    SELECT metric, entity_id, day, avg(value) / 1000 AS latency_ms,
           round_even(latency_ms * 100, 0) / 100 AS rounded,
           CASE WHEN rounded < 1000 THEN 1 WHEN rounded > 2000 THEN 3
                WHEN rounded NOT IN (1000, 2000) THEN 2 END AS severity
    FROM daily_points WHERE usable AND metric IN ('p50', 'p70', 'p90')
    GROUP BY metric, entity_id, day
)
SELECT d.metric, d.entity_id, d.day, d.latency_ms, p.latency_ms AS previous_ms,
       CASE WHEN p.latency_ms > 0 THEN d.latency_ms / p.latency_ms END AS ratio,
       coalesce(d.severity > p.severity, false) AS worsened
FROM days d LEFT JOIN days p ON p.metric = d.metric AND p.entity_id = d.entity_id AND p.day = d.day - 7
