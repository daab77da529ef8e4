WITH spaced AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY entity_id ORDER BY ts) > INTERVAL 5 MINUTE AS after_gap
    FROM minute_points WHERE metric = 'avg' AND usable
),
stretches AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY entity_id ORDER BY ts) AS stretch FROM spaced
),
openings AS (
    SELECT api_name,
           epoch(min(ts) FILTER (band = 'green') OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - ts)
               / 60 AS minutes
    FROM stretches WHERE band IN ('red', 'green')
    WINDOW w AS (PARTITION BY entity_id, stretch ORDER BY ts)
    QUALIFY band = 'red' AND lag(band) OVER w IS DISTINCT FROM 'red'
)
SELECT api_name, count(*) AS outages, count(minutes) AS recovered, avg(minutes) AS mean_minutes,
       max(minutes) AS max_minutes
FROM openings
WHERE api_name IS NOT NULL
GROUP BY api_name
