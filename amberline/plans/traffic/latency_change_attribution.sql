WITH days AS (
    SELECT day, entity_id, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
           avg(latency_us / 1000) AS ms
    FROM log WHERE ts IS NOT NULL AND entity_id IS NOT NULL AND latency_us >= 0
    GROUP BY day, entity_id
)
SELECT day, entity_id, coalesce(d.share, 0) AS traffic_share, coalesce(p.share, 0) AS previous_share,
       coalesce(d.ms, p.ms) AS mean_ms, coalesce(p.ms, d.ms) AS previous_mean_ms,
       traffic_share * (mean_ms - previous_mean_ms) AS speed_effect_ms,
       (traffic_share - previous_share) * previous_mean_ms AS mix_effect_ms
FROM days d FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM days) p USING (day, entity_id)
WHERE day IN (SELECT day FROM days) AND day - 1 IN (SELECT day FROM days)
