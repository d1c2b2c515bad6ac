SELECT service_date, line, line_total_km, line_total_h, line_avg_kmph FROM line_stats
