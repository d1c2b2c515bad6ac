SELECT service_date, count(*) AS rows FROM pings GROUP BY ALL
