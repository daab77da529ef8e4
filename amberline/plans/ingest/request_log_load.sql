SELECT CAST(received_at + INTERVAL 7 HOUR AS DATE) AS arrival_day,
       CASE WHEN ts IS NULL THEN 'no_time' WHEN entity_id IS NULL THEN 'no_entity'
            WHEN latency_us >= 0 THEN 'accepted' ELSE 'bad_latency' END AS outcome,
       count(DISTINCT request_id) AS requests, count(*) - count(DISTINCT request_id) AS extra_copies,
       count(DISTINCT request_id) FILTER (is_error) AS errors, count(DISTINCT day) AS days_touched
FROM log
GROUP BY 1, 2
