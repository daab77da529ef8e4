SELECT resolution, entity_id, bucket_start, count(*) AS requests, count(*) FILTER (is_error) AS errors,
       count(us) AS timed, min(us) AS min_us, avg(us) AS avg_us, max(us) AS max_us
FROM (SELECT entity_id, is_error, if(latency_us >= 0, latency_us, NULL) AS us,
             unnest(['1m', '1h', '1d']) AS resolution,
             unnest([minute, date_trunc('hour', ts), day - INTERVAL 7 HOUR]) AS bucket_start
      FROM log WHERE entity_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY ALL
