-- standalone
SELECT station, obs_ts, timezone('UTC', fetched_at) AS fetched_at, temp, dew_point, rel_humidity, prcp, snow, wind_dir, wind_speed, wind_gust, pressure, sunshine_min, coco FROM weather_obs WHERE station = 'wx0117' AND obs_ts >= (SELECT date_trunc('day', max(obs_ts)) - INTERVAL 7 DAY FROM weather_obs)
