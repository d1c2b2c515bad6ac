, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY service_date, vehicle, "time", lat, lon, line, brigade
                                 ORDER BY polled_at, batch_id) AS rn
    FROM pings
)
SELECT service_date, vehicle, "time", lat, lon, line, brigade, polled_at, batch_id FROM ranked WHERE rn = 1
