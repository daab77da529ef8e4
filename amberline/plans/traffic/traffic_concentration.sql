SELECT api_name, row_number() OVER w AS place, requests, wait_us,
       sum(wait_us) OVER w / sum(wait_us) OVER () AS cumulative_share,
       (sum(wait_us) OVER w - wait_us) * 5 < sum(wait_us) OVER () * 4 AS in_top_80
FROM (SELECT api_name, count(*) AS requests, CAST(sum(latency_us) AS BIGINT) AS wait_us
      FROM named_log WHERE latency_us > 0 GROUP BY api_name)
WINDOW w AS (ORDER BY wait_us DESC, api_name)
