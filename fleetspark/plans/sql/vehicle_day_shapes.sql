, marked AS (
    SELECT *, lat IS NOT NULL AND lon IS NOT NULL AND prev_lat IS NOT NULL AND prev_lon IS NOT NULL
              AND delta_s BETWEEN 1 AND 86400 AND speed_mps <= 33.3
              AND NOT (lat = 0 AND lon = 0) AND NOT (prev_lat = 0 AND prev_lon = 0) AS plausible
    FROM segments
)
SELECT service_date, vehicle, count(*) FILTER (plausible) AS segments,
       coalesce(sum(delta_m) FILTER (plausible), 0) / 1000 AS path_km,
       min(least(lat, prev_lat)) FILTER (plausible) AS min_lat, max(greatest(lat, prev_lat)) FILTER (plausible) AS max_lat,
       min(least(lon, prev_lon)) FILTER (plausible) AS min_lon, max(greatest(lon, prev_lon)) FILTER (plausible) AS max_lon
FROM marked
GROUP BY service_date, vehicle
