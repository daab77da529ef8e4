SELECT hour_start, count(*) AS requests, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 60) AS over_1m, count(*) FILTER (delay > 3600) AS over_1h,
       count(*) FILTER (delay > 86400) AS over_1d,
       quantile_cont(delay, 0.5) AS p50_s, quantile_cont(delay, 0.99) AS p99_s, max(delay) AS max_s
FROM (SELECT DISTINCT request_id, date_trunc('hour', ts) AS hour_start,
                      (epoch_us(received_at) - epoch_us(ts)) / 1000000 AS delay
      FROM log WHERE ts IS NOT NULL)
GROUP BY hour_start
