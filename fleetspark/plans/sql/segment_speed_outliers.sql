, s AS (SELECT *, CAST(hour(ts) AS INTEGER) AS hr FROM segments WHERE speed_mps IS NOT NULL AND line IS NOT NULL),
m AS (SELECT line, hr, quantile_cont(speed_mps, 0.5) AS med FROM s GROUP BY ALL),
d AS (SELECT s.*, m.med, abs(s.speed_mps - m.med) AS dev FROM s JOIN m USING (line, hr)),
a AS (SELECT line, hr, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY ALL)
SELECT service_date, vehicle, batch_id, ts, speed_mps, med, mad
FROM d JOIN a USING (line, hr) WHERE mad > 0 AND dev > 5 * mad
