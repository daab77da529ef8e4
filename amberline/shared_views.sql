WITH
-- Timestamps in these views are UTC without a zone; days are those of Asia/Jakarta (UTC+7).
log AS NOT MATERIALIZED (
    SELECT *, CAST(ts + INTERVAL 7 HOUR AS DATE) AS day, date_trunc('minute', ts) AS minute
    FROM (SELECT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at)
          FROM requests)
),
named_log AS NOT MATERIALIZED (
    SELECT * FROM log JOIN entities USING (entity_id) WHERE api_name IS NOT NULL
),
members AS NOT MATERIALIZED (SELECT DISTINCT zone_id, entity_id FROM zones),
fetches AS NOT MATERIALIZED (
    SELECT resolution, metric, entity_id, api_name, timezone('UTC', ts) AS ts,
           CASE WHEN NOT isnan(value) THEN value END AS value, timezone('UTC', fetched_at) AS fetched_at
    FROM (SELECT '1m' AS resolution, * FROM minute_series UNION ALL SELECT '1d', * FROM daily_series)
),
points AS NOT MATERIALIZED (
    SELECT *, CAST(ts + INTERVAL 7 HOUR AS DATE) AS day, coalesce(isfinite(value), false) AS usable,
           CASE WHEN isfinite(value) THEN round_even(value / 1000 * 100, 0) / 100 END AS ms,
           CASE WHEN ms < 1000 THEN 'green' WHEN ms > 2000 THEN 'red'
                WHEN ms NOT IN (1000, 2000) THEN 'yellow' END AS band
    FROM fetches
    QUALIFY row_number() OVER (PARTITION BY resolution, metric, entity_id, ts ORDER BY fetched_at DESC) = 1
),
minute_points AS NOT MATERIALIZED (SELECT * FROM points WHERE resolution = '1m'),
daily_points AS NOT MATERIALIZED (SELECT * FROM points WHERE resolution = '1d'),
episodes AS NOT MATERIALIZED (
    SELECT entity_id, min(ts) AS started_at, max(ts) + INTERVAL 60 SECOND AS ended_at,
           first(api_name ORDER BY ts) AS api_name, count(*) AS red_minutes,
           avg(value / 1000) AS mean_ms, max(value / 1000) AS peak_ms
    FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY entity_id ORDER BY ts) AS run
          FROM (SELECT *, lag(value) OVER w > 2000005 AND lag(ts) OVER w = ts - INTERVAL 60 SECOND AS continues
                FROM minute_points WHERE metric = 'avg' AND usable
                WINDOW w AS (PARTITION BY entity_id ORDER BY ts))
          WHERE value > 2000005)
    GROUP BY entity_id, run
),
export_text AS NOT MATERIALIZED (
    SELECT export_id, line_no,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
           END AS fields
    FROM (SELECT export_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT export_id,
                       list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
                                   lambda l: l <> '') AS lines
                FROM metric_exports WHERE http_status = 200))
),
export_headers AS NOT MATERIALIZED (
    SELECT export_id, fields AS header,
           list_has_all(fields, ['metricId', 'dt.entity.service_method', 'dt.entity.service_method.name',
                                 'time', 'value']) AS complete
    FROM export_text WHERE line_no = 1
),
export_records AS NOT MATERIALIZED (
    SELECT export_id, metric, resolution, timezone('UTC', fetched_at) AS fetched_at, complete,
           coalesce(len(fields) = len(header), false) AS fits,
           fields[list_position(header, 'metricId')] AS metric_id,
           fields[list_position(header, 'dt.entity.service_method')] AS entity_id,
           fields[list_position(header, 'dt.entity.service_method.name')] AS api_name,
           fields[list_position(header, 'time')] AS time_text,
           fields[list_position(header, 'value')] AS value_text,
           CASE WHEN CAST(try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS VARCHAR) = time_text
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END AS value,
           value IS NOT NULL OR coalesce(value_text, 'NaN') = 'NaN' AS readable,
           round_even(value / 1000 * 100, 0) / 100 AS ms,
           CASE WHEN ms < 1000 THEN 'green' WHEN ms > 2000 THEN 'red'
                WHEN ms NOT IN (1000, 2000) THEN 'yellow' END AS band
    FROM export_text JOIN export_headers USING (export_id) JOIN metric_exports USING (export_id)
    WHERE line_no > 1
),
specs AS NOT MATERIALIZED (
    SELECT *, timezone('UTC', timezone(known_tz, start_wall)) AS start_utc,
           timezone('UTC', timezone(known_tz, end_wall)) AS end_utc,
           CASE WHEN strftime(start_wall, '%Y-%m-%dT%H:%M:%S') || strftime(end_wall, '%Y-%m-%dT%H:%M:%S')
                     = start_local || end_local IS NOT TRUE THEN 'bad_time'
                WHEN known_tz IS NULL THEN 'bad_tz'
                WHEN start_utc >= end_utc THEN 'empty_range' ELSE 'ok' END AS status
    FROM (SELECT report_specs.*, known.name AS known_tz,
                 try_strptime(start_local, '%Y-%m-%dT%H:%M:%S') AS start_wall,
                 try_strptime(end_local, '%Y-%m-%dT%H:%M:%S') AS end_wall
          FROM report_specs LEFT JOIN pg_timezone_names() known ON known.name = coalesce(tz, 'Asia/Jakarta'))
),
spec_log AS NOT MATERIALIZED (
    SELECT spec_id, known_tz, series_cap, log.*
    FROM specs JOIN log ON ts >= start_utc AND ts < end_utc
    WHERE status = 'ok' AND entity_id IS NOT NULL
      AND (zone_id IS NULL
           OR EXISTS (SELECT 1 FROM zones z WHERE z.zone_id = specs.zone_id AND z.entity_id = log.entity_id))
)
