, cells AS (
    SELECT CAST(floor(s.lat * 200) AS INTEGER) AS cell_lat, CAST(floor(s.lon * 200) AS INTEGER) AS cell_lon,
           coalesce(w.prcp > 0, false) AS wet, s.delta_m, s.delta_s
    FROM segments s JOIN hourly w ON CAST(s.ts AS DATE) = w.date AND hour(s.ts) = w.hour
    WHERE s.delta_s BETWEEN 1 AND 86400 AND s.speed_mps <= 33.3
      AND NOT (s.lat = 0 AND s.lon = 0) AND NOT (s.prev_lat = 0 AND s.prev_lon = 0)
),
sums AS (
    SELECT cell_lat, cell_lon, count(*) FILTER (wet) AS wet_segments, count(*) FILTER (NOT wet) AS dry_segments,
           3.6 * sum(delta_m) FILTER (wet) / sum(delta_s) FILTER (wet) AS wet_kmph,
           3.6 * sum(delta_m) FILTER (NOT wet) / sum(delta_s) FILTER (NOT wet) AS dry_kmph
    FROM cells GROUP BY ALL
)
SELECT *, CASE WHEN dry_kmph <> 0 THEN wet_kmph / dry_kmph END AS wet_ratio
FROM sums WHERE wet_segments > 0 AND dry_segments > 0
