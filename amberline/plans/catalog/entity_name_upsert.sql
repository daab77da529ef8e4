SELECT entity_id, coalesce(seen, e.api_name) AS api_name, e.api_name AS previous_name,
       CASE WHEN e.entity_id IS NULL THEN 'inserted'
            WHEN seen IS NOT NULL AND seen IS DISTINCT FROM e.api_name THEN 'renamed'
            ELSE 'unchanged' END AS action
FROM entities e
FULL JOIN (SELECT entity_id,
                  first(api_name ORDER BY fetched_at DESC, api_name) FILTER (api_name IS NOT NULL) AS seen
           FROM fetches GROUP BY entity_id) USING (entity_id)
