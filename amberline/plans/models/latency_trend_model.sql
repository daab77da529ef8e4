WITH days AS (
    SELECT entity_id, day, avg(value) / 1000 AS ms, day - max(day) OVER (PARTITION BY entity_id) AS x
    FROM daily_points WHERE metric = 'p90' AND usable GROUP BY entity_id, day
),
lines AS (
    SELECT entity_id, covar_pop(x, ms) / var_pop(x) AS slope, avg(ms) - slope * avg(x) AS level
    FROM days GROUP BY entity_id HAVING count(*) >= 7
)
SELECT entity_id, count(*) AS observed_days, max(day) AS last_day, slope AS slope_ms_per_day, level AS level_ms,
       level + 7 * slope AS projected_ms, sqrt(avg(pow(ms - level - slope * x, 2))) AS rmse_ms
FROM days JOIN lines USING (entity_id)
GROUP BY entity_id, slope, level
