, placed AS (
    SELECT service_date, vehicle, line, brigade, ts, lat, lon, min((polled_at, batch_id)) AS delivered,
           lat BETWEEN 52.225 AND 52.235 AND lon BETWEEN 21.0 AND 21.02 AS inside
    FROM parsed
    WHERE vehicle IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
      AND date_diff('day', CAST(ts AS DATE), service_date) IN (0, 1)
    GROUP BY service_date, vehicle, line, brigade, ts, lat, lon
),
numbered AS (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, row_number() OVER w AS place, lag(inside) OVER w AS was_inside,
           sum(CASE WHEN inside THEN 0 ELSE 1 END) OVER w AS run
    FROM placed
    WINDOW w AS (PARTITION BY service_date, vehicle ORDER BY ts, lat, lon, line NULLS FIRST, brigade NULLS FIRST, delivered)
),
passages AS (
    SELECT service_date, vehicle, arg_min_null(line, place) AS line, min(ts) AS enter_ts, max(ts) AS leave_ts,
           coalesce(sum(CASE WHEN was_inside THEN 6371000e0 * sqrt(
               power((radians(lon) - radians(lon0)) * cos((radians(lat0) + radians(lat)) / 2), 2)
               + power(radians(lat) - radians(lat0), 2)) END), 0) / 1000 AS km
    FROM numbered WHERE inside GROUP BY service_date, vehicle, run
)
SELECT *, km / ((epoch(leave_ts) - epoch(enter_ts)) / 3600) AS kmph FROM passages WHERE enter_ts < leave_ts
