SELECT service_date, vehicle, batch_id, ts, delta_m, speed_mps,
       CASE WHEN (lat = 0 AND lon = 0) OR (prev_lat = 0 AND prev_lon = 0) THEN 'zero_fix'
            WHEN speed_mps > 33.3 THEN 'too_fast' END AS flag
FROM segments
