WITH whole AS (
    SELECT export_id FROM export_text JOIN export_headers USING (export_id)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY export_id) AND line_no > 1 AND complete
        AND len(fields) = len(header)
),
asks AS (
    SELECT export_id, metric, resolution, entity_id, timezone('UTC', range_start) AS lo,
           timezone('UTC', range_end) AS hi, export_id NOT IN (SELECT export_id FROM whole) AS failed
    FROM export_scopes WHERE entity_id IS NOT NULL AND range_start < range_end
),
spans AS (
    SELECT * FROM asks
    UNION ALL
    SELECT NULL, metric, resolution, entity_id, ts, ts + to_minutes(IF(resolution = '1m', 1, 1440)), false
    FROM export_records WHERE complete AND fits AND readable AND ts IS NOT NULL
),
pieces AS (
    SELECT *, lead(lo) OVER (PARTITION BY metric, resolution, entity_id ORDER BY lo) AS hi
    FROM (SELECT DISTINCT metric, resolution, entity_id, unnest([lo, hi]) AS lo FROM spans)
),
owed AS (
    SELECT metric, resolution, entity_id, p.lo, p.hi, list(export_id) AS ids
    FROM pieces p JOIN spans s USING (metric, resolution, entity_id) WHERE s.lo <= p.lo AND p.hi <= s.hi
    GROUP BY ALL HAVING bool_and(failed)
)
SELECT metric, resolution, entity_id, min(lo) AS range_start, max(hi) AS range_end,
       len(list_distinct(flatten(list(ids)))) AS failed_fetches
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY metric, resolution, entity_id ORDER BY lo) AS run
      FROM (SELECT *, lag(hi) OVER (PARTITION BY metric, resolution, entity_id ORDER BY lo) IS DISTINCT FROM lo AS starts
            FROM owed))
GROUP BY metric, resolution, entity_id, run
