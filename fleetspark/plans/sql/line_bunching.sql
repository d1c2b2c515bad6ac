, minutes AS (
    SELECT service_date, line, vehicle, CAST(floor(epoch(ts) / 60) AS BIGINT) AS minute,
           max({'ts': ts, 'lat': lat, 'lon': lon}) AS last
    FROM segments
    WHERE line IS NOT NULL AND vehicle IS NOT NULL AND speed_mps BETWEEN 1 AND 33.3
    GROUP BY ALL
),
close AS (
    SELECT a.service_date, a.line, a.minute, a.vehicle, b.vehicle AS other
    FROM minutes a
    JOIN minutes b ON a.service_date = b.service_date AND a.line = b.line AND a.minute = b.minute AND a.vehicle <> b.vehicle
    WHERE 6371000e0 * sqrt(power((radians(b.last.lon) - radians(a.last.lon))
                                 * cos((radians(a.last.lat) + radians(b.last.lat)) / 2), 2)
                           + power(radians(b.last.lat) - radians(a.last.lat), 2)) < 300
),
bunched AS (
    SELECT DISTINCT service_date, line, vehicle, minute
    FROM close c
    WHERE EXISTS (SELECT 1 FROM close p WHERE p.service_date = c.service_date AND p.line = c.line AND p.vehicle = c.vehicle
                  AND p.other = c.other AND p.minute = c.minute - 1)
      AND EXISTS (SELECT 1 FROM close p WHERE p.service_date = c.service_date AND p.line = c.line AND p.vehicle = c.vehicle
                  AND p.other = c.other AND p.minute = c.minute - 2)
)
SELECT service_date, line, count(*) AS vehicle_minutes, count(b.vehicle) AS bunched_minutes,
       count(b.vehicle) / CAST(count(*) AS DOUBLE) AS bunched_share
FROM minutes LEFT JOIN bunched b USING (service_date, line, vehicle, minute)
GROUP BY service_date, line
