SELECT service_date, line, line_total_km,
       CAST(rank() OVER (PARTITION BY service_date ORDER BY line_total_km DESC) AS INTEGER) AS rank
FROM line_stats WHERE line IS NOT NULL AND line_total_km IS NOT NULL
