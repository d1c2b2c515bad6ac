SELECT service_date, vehicle, batch_id, line, brigade, ts, lat, lon, prev_ts, prev_lat, prev_lon FROM segments
