SELECT service_date, line, vehicle, brigade, total_km, total_h, avg_kmph FROM vehicle_stats
