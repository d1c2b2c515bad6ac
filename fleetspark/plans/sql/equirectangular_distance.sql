SELECT service_date, vehicle, batch_id, lat, lon, prev_lat, prev_lon, delta_m FROM segments
