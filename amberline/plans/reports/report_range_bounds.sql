SELECT spec_id, status,
       CASE WHEN status NOT LIKE 'bad%' THEN strftime(start_utc, '%Y-%m-%dT%H:%M:%SZ') END AS from_utc,
       CASE WHEN status NOT LIKE 'bad%' THEN strftime(end_utc, '%Y-%m-%dT%H:%M:%SZ') END AS to_utc,
       CASE WHEN status NOT LIKE 'bad%' THEN 'Date Range: ' || start_local[:10] || ' - ' || end_local[:10]
       END AS date_range
FROM specs
