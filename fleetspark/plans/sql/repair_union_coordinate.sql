-- standalone
SELECT batch_id, timezone('UTC', polled_at) AS polled_at, service_date, line, vehicle, brigade, "time", lat,
       coalesce(lon.member0, CAST(lon.member1 AS DOUBLE)) AS lon
FROM bus_pings_drift
