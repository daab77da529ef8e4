SELECT day, api_name,
       count(DISTINCT (entity_id, minute)) FILTER (ms < 1000) AS green_minutes,
       count(DISTINCT (entity_id, minute)) FILTER (ms > 1000 AND ms < 2000) AS yellow_minutes,
       count(DISTINCT (entity_id, minute)) FILTER (ms > 2000) AS red_minutes,
       count(*) FILTER (ms < 1000) AS green_requests, count(*) FILTER (ms > 1000 AND ms < 2000) AS yellow_requests,
       count(*) FILTER (ms > 2000) AS red_requests
FROM (SELECT *, round_even(avg(latency_us) OVER (PARTITION BY entity_id, minute) / 1000 * 100, 0) / 100 AS ms
      FROM named_log WHERE ts IS NOT NULL)
WHERE ms NOT IN (1000, 2000)
GROUP BY day, api_name
