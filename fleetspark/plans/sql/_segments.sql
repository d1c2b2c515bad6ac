-- Shared definitions: both ping tables with a double longitude, the strictly
-- parsed wall-clock time, and each ping's predecessor within its vehicle-day.
WITH pings AS (
    SELECT batch_id, timezone('UTC', polled_at) AS polled_at, service_date, line, vehicle, brigade,
           "time", lat, lon
    FROM bus_pings
    UNION ALL
    SELECT batch_id, timezone('UTC', polled_at) AS polled_at, service_date, line, vehicle, brigade,
           "time", lat, coalesce(lon.member0, CAST(lon.member1 AS DOUBLE)) AS lon
    FROM bus_pings_drift
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match("time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("time", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM pings
),
prev AS (
    SELECT *,
           lag(ts) OVER w AS prev_ts,
           lag(lat) OVER w AS prev_lat,
           lag(lon) OVER w AS prev_lon
    FROM parsed
    WINDOW w AS (PARTITION BY service_date, vehicle
                 ORDER BY ts NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, line NULLS FIRST,
                          brigade NULLS FIRST, polled_at NULLS FIRST, batch_id NULLS FIRST)
),
seg AS (
    SELECT service_date, batch_id, polled_at, line, vehicle, brigade, ts, lat, lon,
           prev_ts, prev_lat, prev_lon, "time",
           CAST(epoch(ts) AS BIGINT) - CAST(epoch(prev_ts) AS BIGINT) AS delta_s,
           6371000e0 * sqrt(
               power((radians(lon) - radians(prev_lon)) * cos((radians(prev_lat) + radians(lat)) / 2), 2)
               + power(radians(lat) - radians(prev_lat), 2)) AS delta_m
    FROM prev
),
segments AS (
    SELECT *, CASE WHEN delta_s <> 0 THEN delta_m / delta_s END AS speed_mps FROM seg
),
hourly AS (
    SELECT CAST(obs_ts AS DATE) AS date, CAST(hour(obs_ts) AS INTEGER) AS hour,
           CASE WHEN NOT isnan(arg_max_null(prcp, fetched_at)) THEN arg_max_null(prcp, fetched_at) END AS prcp,
           CASE WHEN NOT isnan(arg_max_null(coco, fetched_at)) THEN arg_max_null(coco, fetched_at) END AS coco,
           CASE WHEN NOT isnan(arg_max_null(wind_speed, fetched_at)) THEN arg_max_null(wind_speed, fetched_at) END AS wind_speed
    FROM weather_obs
    WHERE station = 'wx0117'
    GROUP BY obs_ts
),
joined AS (
    SELECT s.service_date, s.line, s.vehicle, s.brigade, s.ts, s.delta_s, s.delta_m,
           w.prcp, w.coco, w.wind_speed,
           CASE WHEN w.prcp > 0 THEN 1 ELSE 0 END AS rain,
           CASE WHEN w.wind_speed < 20 THEN 'calm' WHEN w.wind_speed < 40 THEN 'moderate'
                WHEN w.wind_speed IS NOT NULL THEN 'strong' END AS wind
    FROM segments s
    JOIN hourly w ON CAST(s.ts AS DATE) = w.date AND hour(s.ts) = w.hour
),
vehicle_stats AS (
    SELECT service_date, line, vehicle, brigade,
           sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
           CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
    FROM segments GROUP BY ALL
),
line_stats AS (
    SELECT service_date, line, sum(total_km) AS line_total_km, sum(total_h) AS line_total_h,
           avg(CASE WHEN avg_kmph <> 0 THEN avg_kmph END) AS line_avg_kmph
    FROM vehicle_stats GROUP BY ALL
),
condition_stats AS (
    SELECT service_date, line, vehicle, brigade, coco,
           sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
           CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
    FROM joined GROUP BY ALL
),
rain_stats AS (
    SELECT service_date, line, vehicle, brigade, rain,
           sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
           CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
    FROM joined GROUP BY ALL
),
line_rain AS (
    SELECT service_date, line, rain, sum(total_km) AS line_total_km, avg(total_km) AS line_avg_km,
           avg(total_h) AS line_avg_h, avg(CASE WHEN avg_kmph <> 0 THEN avg_kmph END) AS line_avg_kmph
    FROM rain_stats GROUP BY ALL
),
with_speed AS (
    SELECT * FROM condition_stats WHERE avg_kmph IS NOT NULL AND NOT isnan(avg_kmph)
)
, wind_stats AS (
    SELECT service_date, line, vehicle, brigade, wind, sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
           CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
    FROM joined GROUP BY ALL
),
tables AS (
    SELECT 'veh_stats' AS table_name, service_date, [line, vehicle, brigade] AS parts,
           {'TotalDist_km': total_km, 'TotalTime_h': total_h, 'AvgSpeed_kmph': avg_kmph}::JSON AS measures
    FROM vehicle_stats
    UNION ALL
    SELECT 'line_stats', service_date, [line],
           {'TotalDistLine_km': line_total_km, 'TotalTimeLine_h': line_total_h, 'AvgSpeedLine_kmph': line_avg_kmph}::JSON
    FROM line_stats
    UNION ALL
    SELECT 'bus_weather_stats', service_date, [line, printf('%.1f', coco), vehicle, brigade],
           {'TotalDist_km': total_km, 'TotalTime_h': total_h, 'AvgSpeed_kmph': avg_kmph}::JSON
    FROM condition_stats
    UNION ALL
    SELECT 'bus_weather_wind_stats', service_date, [line, vehicle, brigade, wind],
           {'TotalDist_km': total_km, 'TotalTime_h': total_h, 'AvgSpeed_kmph': avg_kmph}::JSON
    FROM wind_stats
    UNION ALL
    SELECT 'bus_weather_line_stats', service_date, [line, CAST(rain AS VARCHAR)],
           {'TotalDistLine_km': line_total_km, 'AvgDistLine_km': line_avg_km, 'AvgTimeLine_h': line_avg_h,
            'AvgSpeedLine_kmph': line_avg_kmph}::JSON
    FROM line_rain
),
measured AS (
    SELECT table_name, measures, unnest(json_keys(measures)) AS measure,
           strftime(service_date, '%Y%m%d') || '_' || array_to_string(list_transform(parts, lambda p: coalesce(p, 'None')), '_') AS row_key
    FROM tables
),
computed AS (
    SELECT table_name, row_key, measure, max(CAST(json_extract(measures, '$.' || measure) AS DOUBLE)) AS computed, true AS is_computed
    FROM measured GROUP BY table_name, row_key, measure
)
