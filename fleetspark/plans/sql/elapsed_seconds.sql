SELECT service_date, vehicle, batch_id, ts, prev_ts, delta_s FROM segments
