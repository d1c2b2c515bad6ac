WITH newest AS (
    SELECT * FROM weather_obs
    QUALIFY row_number() OVER (PARTITION BY station, obs_ts ORDER BY fetched_at DESC) = 1
)
SELECT CAST(obs_ts AS DATE) AS date, CAST(hour(obs_ts) AS INTEGER) AS hour, min(station) AS station,
       arg_min(prcp, station) FILTER (prcp IS NOT NULL AND NOT isnan(prcp)) AS prcp,
       arg_min(coco, station) FILTER (coco IS NOT NULL AND NOT isnan(coco)) AS coco,
       arg_min(wind_speed, station) FILTER (wind_speed IS NOT NULL AND NOT isnan(wind_speed)) AS wind_speed,
       arg_min(temp, station) FILTER (temp IS NOT NULL AND NOT isnan(temp)) AS temp
FROM newest
GROUP BY obs_ts
