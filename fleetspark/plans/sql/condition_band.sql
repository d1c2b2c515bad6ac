-- standalone
WITH h AS (SELECT CAST(obs_ts AS DATE) AS date, CAST(hour(obs_ts) AS INTEGER) AS hour,
           CASE WHEN NOT isnan(arg_max_null(temp, fetched_at)) THEN arg_max_null(temp, fetched_at) END AS temp,
           CASE WHEN NOT isnan(arg_max_null(dew_point, fetched_at)) THEN arg_max_null(dew_point, fetched_at) END AS dew_point,
           CASE WHEN NOT isnan(arg_max_null(rel_humidity, fetched_at)) THEN arg_max_null(rel_humidity, fetched_at) END AS rel_humidity,
           CASE WHEN NOT isnan(arg_max_null(prcp, fetched_at)) THEN arg_max_null(prcp, fetched_at) END AS prcp,
           CASE WHEN NOT isnan(arg_max_null(snow, fetched_at)) THEN arg_max_null(snow, fetched_at) END AS snow,
           CASE WHEN NOT isnan(arg_max_null(wind_dir, fetched_at)) THEN arg_max_null(wind_dir, fetched_at) END AS wind_dir,
           CASE WHEN NOT isnan(arg_max_null(wind_speed, fetched_at)) THEN arg_max_null(wind_speed, fetched_at) END AS wind_speed,
           CASE WHEN NOT isnan(arg_max_null(wind_gust, fetched_at)) THEN arg_max_null(wind_gust, fetched_at) END AS wind_gust,
           CASE WHEN NOT isnan(arg_max_null(pressure, fetched_at)) THEN arg_max_null(pressure, fetched_at) END AS pressure,
           CASE WHEN NOT isnan(arg_max_null(sunshine_min, fetched_at)) THEN arg_max_null(sunshine_min, fetched_at) END AS sunshine_min,
           CASE WHEN NOT isnan(arg_max_null(coco, fetched_at)) THEN arg_max_null(coco, fetched_at) END AS coco
    FROM weather_obs WHERE station = 'wx0117' GROUP BY obs_ts)
SELECT date, hour, coco, CASE WHEN coco <= 2 THEN 'best' WHEN coco <= 5 THEN 'average' WHEN coco IS NOT NULL THEN 'worst' END AS band FROM h
