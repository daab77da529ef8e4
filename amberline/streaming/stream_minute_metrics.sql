SELECT * EXCLUDE (ms),
       CASE WHEN ms < 1000 THEN 'green' WHEN ms > 2000 THEN 'red'
            WHEN ms NOT IN (1000, 2000) THEN 'yellow' END AS band
FROM (SELECT entity_id, minute AS minute_start, count(*) AS requests, count(*) FILTER (is_error) AS errors,
             avg(latency_us) AS avg_us, max(latency_us) AS max_us, round_even(avg_us / 1000 * 100, 0) / 100 AS ms
      FROM log WHERE entity_id IS NOT NULL AND ts IS NOT NULL
      GROUP BY entity_id, minute)
