SELECT service_date, batch_id, polled_at, line, vehicle, brigade, ts, lat, lon, prev_ts, prev_lat, prev_lon, delta_s, delta_m, speed_mps FROM segments
