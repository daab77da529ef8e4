SELECT nfc_normalize(lower(rtrim(trim(split_part(api_name, '?', 1), ' '), '/'))) AS route,
       count(*) AS spellings, CAST(sum(bearers) AS BIGINT) AS endpoints, CAST(sum(n) AS BIGINT) AS requests,
       first(api_name ORDER BY n DESC, api_name) AS main_name, CAST(sum(n) - max(n) AS BIGINT) AS other_requests
FROM (SELECT api_name, count(DISTINCT entity_id) AS bearers, count(request_id) AS n
      FROM entities LEFT JOIN log USING (entity_id) WHERE api_name IS NOT NULL GROUP BY api_name)
GROUP BY route
HAVING count(*) >= 2
