WITH ranked AS (
    SELECT zone_id, entity_id, count(*) AS n, count(*) FILTER (is_error) AS errors,
           row_number() OVER (PARTITION BY zone_id ORDER BY api_name NULLS LAST, entity_id) AS place
    FROM members JOIN log USING (entity_id) LEFT JOIN entities USING (entity_id)
    GROUP BY zone_id, entity_id, api_name
)
SELECT zone_id, cap, count(*) AS series_total, CAST(sum(n) AS BIGINT) AS requests,
       count(*) FILTER (place > cap) AS hidden_series,
       CAST(sum(if(place > cap, n, 0)) AS BIGINT) AS hidden_requests,
       CAST(sum(if(place > cap, errors, 0)) AS BIGINT) AS hidden_errors,
       last(entity_id ORDER BY place) FILTER (place <= cap) AS last_kept_entity
FROM (SELECT *, unnest([10, 100, 700]) AS cap FROM ranked)
GROUP BY zone_id, cap
