SELECT entity_id, day, logged, reported,
       CASE WHEN reported IS NULL THEN 'log_only' WHEN logged IS NULL THEN 'series_only'
            WHEN logged = reported THEN 'equal' WHEN logged < reported THEN 'log_lower'
            ELSE 'log_higher' END AS status,
       CASE WHEN reported > 0 THEN logged / reported END AS coverage
FROM (SELECT entity_id, day, count(DISTINCT request_id) AS logged
      FROM log WHERE entity_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
FULL JOIN (SELECT entity_id, day, sum(value) AS reported
           FROM daily_points WHERE metric = 'count' AND usable GROUP BY 1, 2) USING (entity_id, day)
