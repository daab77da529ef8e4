WITH lines AS (
    SELECT export_id,
           CASE WHEN NOT fits THEN 'bad_shape' WHEN entity_id IS NULL OR ts IS NULL THEN 'bad_key'
                WHEN NOT readable THEN 'bad_value' WHEN value IS NULL THEN 'missing' ELSE 'good' END AS kind
    FROM export_records WHERE complete
)
SELECT export_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed' WHEN complete IS NOT TRUE THEN 'bad_header'
            WHEN count(kind) = 0 THEN 'no_data' WHEN bool_or(kind LIKE 'bad%') THEN 'damaged'
            ELSE 'ok' END AS verdict,
       count(*) FILTER (kind = 'bad_shape') AS bad_shape, count(*) FILTER (kind = 'bad_key') AS bad_key,
       count(*) FILTER (kind = 'bad_value') AS bad_value, count(*) FILTER (kind = 'missing') AS missing_values,
       count(*) FILTER (kind = 'good') AS good_values
FROM metric_exports LEFT JOIN export_headers USING (export_id) LEFT JOIN lines USING (export_id)
GROUP BY export_id, http_status, complete
