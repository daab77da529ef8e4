SELECT metric, entity_id,
       strftime(min(day), '%Y-%m-%dT00:00:00') AS start_local,
       strftime(max(day) + 1, '%Y-%m-%dT00:00:00') AS end_local,
       strftime(min(day) - 1, '%Y-%m-%dT17:00:00Z') AS from_utc,
       strftime(max(day), '%Y-%m-%dT17:00:00Z') AS to_utc
FROM daily_points
GROUP BY metric, entity_id
