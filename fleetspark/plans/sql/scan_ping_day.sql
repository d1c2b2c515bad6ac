SELECT batch_id, polled_at, service_date, line, vehicle, brigade, "time", lat, lon FROM pings WHERE service_date = (SELECT min(service_date) FROM pings)
