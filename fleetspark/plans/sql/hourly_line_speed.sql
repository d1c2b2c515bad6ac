SELECT line, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS segments, sum(delta_m) / 1000e0 AS km,
       sum(delta_s) / 3600e0 AS h,
       CASE WHEN sum(delta_s) <> 0 THEN (sum(delta_m) / 1000e0) / (sum(delta_s) / 3600e0) END AS kmph
FROM segments WHERE ts IS NOT NULL AND delta_s IS NOT NULL AND delta_m IS NOT NULL
GROUP BY ALL
