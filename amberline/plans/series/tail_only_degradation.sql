WITH known AS (SELECT * FROM minute_points WHERE usable)
SELECT tail.day, tail.api_name, count(*) AS complete_minutes,
       count(*) FILTER (low.band = 'green' AND tail.band = 'red') AS tail_only,
       count(*) FILTER (low.band = 'red') AS general,
       count(*) FILTER (low.value > mid.value OR mid.value > tail.value) AS out_of_order,
       median(tail.value / low.value) FILTER (low.value > 0) AS median_tail_ratio
FROM known low JOIN known mid USING (entity_id, ts) JOIN known tail USING (entity_id, ts)
WHERE low.metric = 'p50' AND mid.metric = 'p75' AND tail.metric = 'p95' AND tail.api_name IS NOT NULL
GROUP BY 1, 2
