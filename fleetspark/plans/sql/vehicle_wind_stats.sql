SELECT service_date, line, vehicle, brigade, wind,
       sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h,
       CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS avg_kmph
FROM joined GROUP BY ALL
