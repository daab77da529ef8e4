SELECT api_name, lower_ms, upper_ms,
       count(*) FILTER (ms >= lower_ms AND coalesce(ms < upper_ms, true)) AS requests,
       count(*) FILTER (coalesce(ms < upper_ms, true)) / count(*) AS cumulative_share
FROM (SELECT api_name, latency_us / 1000 AS ms,
             unnest([0, 125, 250, 500, 1000, 2000, 4000, 8000, 16000]) AS lower_ms,
             unnest([125, 250, 500, 1000, 2000, 4000, 8000, 16000, NULL]) AS upper_ms
      FROM named_log WHERE latency_us >= 0)
GROUP BY 1, 2, 3
