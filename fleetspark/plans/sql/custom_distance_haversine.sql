, hav AS (
    SELECT service_date, vehicle, batch_id, ts, delta_s,
           2 * 6371000e0 * asin(sqrt(power(sin((radians(lat) - radians(prev_lat)) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(lat)) * power(sin((radians(lon) - radians(prev_lon)) / 2), 2))) AS delta_m
    FROM segments
)
SELECT service_date, vehicle, batch_id, ts, delta_s, delta_m,
       CASE WHEN delta_s <> 0 THEN delta_m / delta_s END AS speed_mps
FROM hav
