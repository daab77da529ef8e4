SELECT day, api_name, percentile_50, percentile_70, percentile_90,
       CASE WHEN rate = floor(rate) THEN printf('%d %%', CAST(rate AS BIGINT))
            ELSE printf('%.2f %%', rate) END AS error_rate,
       total_request, 'Date Range: 2024-08-26 - 2024-09-11' AS date_range
FROM (
    SELECT strftime(ts + INTERVAL 7 HOUR, '%Y-%m-%d') AS day, api_name,
           avg(ms) FILTER (metric = 'p50') AS percentile_50,
           avg(ms) FILTER (metric = 'p70') AS percentile_70,
           avg(ms) FILTER (metric = 'p90') AS percentile_90,
           round_even(avg(value) FILTER (metric = 'error_rate') * 100, 0) / 100 AS rate,
           CAST(trunc(sum(coalesce(value, 0)) FILTER (metric = 'count')) AS BIGINT) AS total_request
    FROM export_records
    WHERE resolution = '1d' AND fits AND readable AND api_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(metric IN ('p50', 'p70', 'p90'))
)
