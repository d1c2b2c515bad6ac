, reports AS (
    SELECT service_date, count(*) AS pings,
           count(DISTINCT vehicle) AS vehicles, count(DISTINCT line) AS lines,
           sum(delta_m) / 1000e0 AS total_km, sum(delta_s) / 3600e0 AS total_h
    FROM segments GROUP BY ALL
),
distinct_reports AS (
    SELECT service_date, count(*) AS n FROM (
        SELECT DISTINCT service_date, vehicle, "time", lat, lon, line, brigade FROM segments) GROUP BY ALL
)
SELECT r.service_date, r.vehicles, r.lines, r.pings, r.pings - d.n AS repeats, r.total_km, r.total_h
FROM reports r JOIN distinct_reports d USING (service_date)
