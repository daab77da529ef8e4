SELECT day, api_name, count(*) FILTER (ms < 1000) AS green, count(*) FILTER (ms > 1000 AND ms < 2000) AS yellow,
       count(*) FILTER (ms > 2000) AS red
FROM (SELECT day, api_name, round_even(avg(latency_us) / 1000 * 100, 0) / 100 AS ms
      FROM named_log WHERE ts IS NOT NULL GROUP BY day, api_name, entity_id, minute)
WHERE ms NOT IN (1000, 2000)
GROUP BY day, api_name
