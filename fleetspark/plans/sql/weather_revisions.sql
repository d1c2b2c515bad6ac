-- standalone
WITH cleaned AS (
  SELECT station, obs_ts, fetched_at, CASE WHEN NOT isnan(prcp) THEN prcp END AS prcp, CASE WHEN NOT isnan(coco) THEN coco END AS coco
  FROM weather_obs
)
SELECT station, obs_ts, count(*) AS exports,
       arg_min_null(prcp, fetched_at) AS first_prcp, arg_max_null(prcp, fetched_at) AS last_prcp,
       arg_min_null(coco, fetched_at) AS first_coco, arg_max_null(coco, fetched_at) AS last_coco
FROM cleaned GROUP BY station, obs_ts
HAVING count(DISTINCT coalesce(CAST(prcp AS VARCHAR), 'missing')) > 1 OR count(DISTINCT coalesce(CAST(coco AS VARCHAR), 'missing')) > 1
