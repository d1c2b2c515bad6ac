, d AS (SELECT min(service_date) AS day FROM pings),
dseg AS (SELECT * FROM segments WHERE service_date = (SELECT day FROM d)),
djoined AS (SELECT * FROM joined WHERE service_date = (SELECT day FROM d)),
veh AS (
    SELECT service_date, line, vehicle, brigade, sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
           CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
    FROM dseg GROUP BY ALL
),
lin AS (
    SELECT service_date, line, sum(total_km) AS a, sum(total_h) AS b, avg(CASE WHEN avg_kmph <> 0 THEN avg_kmph END) AS c
    FROM veh GROUP BY ALL
),
cond AS (
    SELECT service_date, line, vehicle, brigade, coco, sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
           CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
    FROM djoined GROUP BY ALL
),
wnd AS (
    SELECT service_date, line, vehicle, brigade, wind, sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
           CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
    FROM djoined GROUP BY ALL
),
rn AS (
    SELECT service_date, line, vehicle, brigade, rain, sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
           CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
    FROM djoined GROUP BY ALL
),
lrain AS (
    SELECT service_date, line, rain, sum(total_km) AS a, avg(total_km) AS b, avg(total_h) AS c,
           avg(CASE WHEN avg_kmph <> 0 THEN avg_kmph END) AS e
    FROM rn GROUP BY ALL
),
keyed AS (
    SELECT 'veh_stats' AS table_name,
           concat_ws('_', strftime(service_date, '%Y%m%d'), coalesce(line, 'None'), coalesce(vehicle, 'None'), coalesce(brigade, 'None')) AS row_key,
           [('TotalDist_km', total_km), ('TotalTime_h', total_h), ('AvgSpeed_kmph', avg_kmph)] AS m FROM veh
    UNION ALL
    SELECT 'line_stats', concat_ws('_', strftime(service_date, '%Y%m%d'), coalesce(line, 'None')),
           [('TotalDistLine_km', a), ('TotalTimeLine_h', b), ('AvgSpeedLine_kmph', c)] FROM lin
    UNION ALL
    SELECT 'bus_weather_stats',
           concat_ws('_', strftime(service_date, '%Y%m%d'), coalesce(line, 'None'), coalesce(CAST(coco AS VARCHAR), 'None'),
                     coalesce(vehicle, 'None'), coalesce(brigade, 'None')),
           [('TotalDist_km', total_km), ('TotalTime_h', total_h), ('AvgSpeed_kmph', avg_kmph)] FROM cond
    UNION ALL
    SELECT 'bus_weather_wind_stats',
           concat_ws('_', strftime(service_date, '%Y%m%d'), coalesce(line, 'None'), coalesce(vehicle, 'None'),
                     coalesce(brigade, 'None'), coalesce(wind, 'None')),
           [('TotalDist_km', total_km), ('TotalTime_h', total_h), ('AvgSpeed_kmph', avg_kmph)] FROM wnd
    UNION ALL
    SELECT 'bus_weather_line_stats',
           concat_ws('_', strftime(service_date, '%Y%m%d'), coalesce(line, 'None'), CAST(rain AS VARCHAR)),
           [('TotalDistLine_km', a), ('AvgDistLine_km', b), ('AvgTimeLine_h', c), ('AvgSpeedLine_kmph', e)] FROM lrain
)
SELECT table_name, row_key, u.m[1] AS measure, u.m[2] AS value FROM (SELECT table_name, row_key, unnest(m) AS m FROM keyed) u
