WITH minutes AS (
    SELECT entity_id, count(*) AS n, CAST(sum(latency_us) AS DOUBLE) / count(*) AS mean
    FROM log WHERE entity_id IS NOT NULL AND ts IS NOT NULL AND latency_us >= 0
    GROUP BY entity_id, minute
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY n) AS by_n,
           row_number() OVER (PARTITION BY entity_id ORDER BY mean) AS by_mean
    FROM minutes
)
SELECT entity_id, count(*) AS active_minutes,
       CASE WHEN min(n) < max(n) AND min(mean) < max(mean) THEN corr(n, mean) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(n_rank, mean_rank) END AS spearman
FROM (SELECT *, avg(by_n) OVER (PARTITION BY entity_id, n) AS n_rank,
             avg(by_mean) OVER (PARTITION BY entity_id, mean) AS mean_rank
      FROM numbered)
GROUP BY entity_id
HAVING count(*) >= 10
