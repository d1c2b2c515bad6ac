-- standalone
SELECT CAST(obs_ts AS DATE) AS date, CAST(hour(obs_ts) AS INTEGER) AS hour, station, timezone('UTC', fetched_at) AS fetched_at,
       temp, prcp, wind_speed, coco
FROM weather_obs
