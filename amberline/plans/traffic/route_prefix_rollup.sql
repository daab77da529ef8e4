WITH routes AS (
    SELECT entity_id, segments, unnest([0, 1, 2, 3]) AS depth
    FROM (SELECT entity_id,
                 list_filter(string_split(split_part(api_name, '?', 1), '/'), lambda s: s <> '') AS segments
          FROM entities WHERE api_name LIKE '/%')
)
SELECT '/' || coalesce(array_to_string(segments[:depth], '/'), '') AS prefix, depth,
       count(DISTINCT entity_id) AS endpoints, count(*) AS requests, count(*) FILTER (is_error) AS errors,
       quantile_cont(latency_us / 1000, 0.9) FILTER (latency_us >= 0) AS p90_ms
FROM log JOIN routes USING (entity_id)
WHERE depth <= len(segments)
GROUP BY 1, 2
