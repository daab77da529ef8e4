WITH timed AS (SELECT *, latency_us / 1000 AS ms FROM named_log WHERE ts IS NOT NULL AND latency_us >= 0),
steps AS (
    SELECT api_name, day, latency_us, count(*) FILTER (today) AS a, count(*) FILTER (NOT today) AS b
    FROM (SELECT api_name, day, latency_us, true AS today FROM timed
          UNION ALL SELECT api_name, day + 1, latency_us, false FROM timed)
    GROUP BY 1, 2, 3
),
curves AS (
    SELECT *, sum(a) OVER w AS size_a, sum(b) OVER w AS size_b,
           sum(a) OVER (w ORDER BY latency_us) * size_b - sum(b) OVER (w ORDER BY latency_us) * size_a AS gap
    FROM steps WINDOW w AS (PARTITION BY api_name, day)
)
SELECT api_name, day, CAST(size_a AS BIGINT) AS requests, CAST(size_b AS BIGINT) AS previous_requests,
       abs(gap) / (size_a * size_b) AS distance, latency_us AS at_us, gap < 0 AS slower
FROM curves
WHERE size_a >= 20 AND size_b >= 20
QUALIFY row_number() OVER (PARTITION BY api_name, day ORDER BY abs(gap) DESC, latency_us) = 1
