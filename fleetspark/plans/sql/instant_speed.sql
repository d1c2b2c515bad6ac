SELECT service_date, vehicle, batch_id, ts, delta_s, delta_m, speed_mps FROM segments
