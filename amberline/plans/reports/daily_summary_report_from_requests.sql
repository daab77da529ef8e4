WITH endpoint_days AS (
    SELECT day, api_name, count(*) AS total, 100.0 * count(*) FILTER (is_error) / count(*) AS rate,
           list(latency_us ORDER BY latency_us) FILTER (latency_us IS NOT NULL) AS sorted
    FROM named_log
    WHERE day BETWEEN DATE '2024-08-26' AND DATE '2024-09-10'
      AND entity_id IN (SELECT entity_id FROM zones WHERE zone_id = 'main')
    GROUP BY day, api_name, entity_id
),
-- The interpolation is written out, since the last bit of quantile_cont could tip a rounding tie.
rounded AS (
    SELECT *, list_transform(
        list_transform([0.5, 0.7, 0.9], lambda p: CAST(p AS DOUBLE) * (len(sorted) - 1)),
        lambda i: round_even((sorted[floor(i)::INT + 1]
            + (i - floor(i)) * (sorted[ceil(i)::INT + 1] - sorted[floor(i)::INT + 1])) / 1000 * 100, 0) / 100
    ) AS ms
    FROM endpoint_days
)
SELECT CAST(day AS VARCHAR) AS day, api_name, percentile_50, percentile_70, percentile_90,
       CASE WHEN rate = floor(rate) THEN printf('%d %%', CAST(rate AS BIGINT))
            ELSE printf('%.2f %%', rate) END AS error_rate,
       total_request
FROM (SELECT day, api_name, avg(ms[1]) AS percentile_50, avg(ms[2]) AS percentile_70,
             avg(ms[3]) AS percentile_90, round_even(avg(rate) * 100, 0) / 100 AS rate,
             CAST(sum(total) AS BIGINT) AS total_request
      FROM rounded GROUP BY day, api_name)
