SELECT line, avg(total_km) AS mean_km FROM with_speed WHERE line IS NOT NULL GROUP BY ALL
