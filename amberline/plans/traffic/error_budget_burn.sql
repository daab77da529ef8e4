SELECT *, bad_requests / requests / 0.01 AS burn_1d,
       sum(bad_requests) OVER week / sum(requests) OVER week / 0.01 AS burn_7d,
       sum(bad_requests) OVER so_far / sum(requests) OVER so_far / 0.01 AS burn_to_date,
       sum(bad_requests) OVER so_far * 100 > sum(requests) OVER so_far AS exhausted
FROM (SELECT api_name, day, count(*) AS requests,
             count(*) FILTER (is_error OR latency_us > 2000000) AS bad_requests
      FROM named_log WHERE ts IS NOT NULL GROUP BY api_name, day)
WINDOW so_far AS (PARTITION BY api_name ORDER BY day),
       week AS (PARTITION BY api_name ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
