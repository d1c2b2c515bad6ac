-- standalone
SELECT CAST(obs_ts AS DATE) AS date, CAST(hour(obs_ts) AS INTEGER) AS hour,
       CASE WHEN NOT isnan(arg_max_null(prcp, fetched_at)) THEN arg_max_null(prcp, fetched_at) END AS prcp,
       CASE WHEN NOT isnan(arg_max_null(coco, fetched_at)) THEN arg_max_null(coco, fetched_at) END AS coco,
       CASE WHEN NOT isnan(arg_max_null(wind_speed, fetched_at)) THEN arg_max_null(wind_speed, fetched_at) END AS wind_speed,
       CASE WHEN NOT isnan(arg_max_null(temp, fetched_at)) THEN arg_max_null(temp, fetched_at) END AS temp
FROM weather_obs WHERE station = 'wx0117' GROUP BY obs_ts
