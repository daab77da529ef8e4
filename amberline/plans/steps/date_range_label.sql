SELECT api_name, 'Date Range: ' || min(day) || ' - ' || (max(day) + 1) AS date_range
FROM (SELECT *, CAST(ts + INTERVAL 7 HOUR AS DATE) AS day FROM fetches)
WHERE resolution = '1d' AND api_name IS NOT NULL
GROUP BY api_name
