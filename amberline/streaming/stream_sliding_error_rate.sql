SELECT api_name, window_start, count(*) AS requests, count(*) FILTER (is_error) AS errors,
       100.0 * errors / count(*) AS error_rate
FROM (SELECT api_name, is_error,
             time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
      FROM named_log WHERE ts IS NOT NULL)
GROUP BY api_name, window_start
HAVING count(*) >= 10 AND errors * 20 >= count(*)
