, m AS (SELECT line, avg(total_km) AS mean_km FROM with_speed WHERE line IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY mean_km DESC, line) AS INTEGER) AS rank, line, mean_km
FROM m ORDER BY mean_km DESC, line LIMIT 10
