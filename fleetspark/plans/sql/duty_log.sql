, placed AS (
    SELECT DISTINCT upper(trim(line, ' ')) AS line, regexp_replace(trim(brigade, ' '), '^0+(.)', '\1') AS brigade, vehicle, ts, lat, lon
    FROM parsed
    WHERE ts IS NOT NULL AND trim(vehicle) <> '' AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
      AND service_date - CAST(ts AS DATE) IN (0, 1) AND trim(line, ' ') <> '' AND trim(brigade, ' ') <> ''
),
gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY line, brigade ORDER BY ts)) AS gap FROM placed
),
dealt AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 10800) OVER (PARTITION BY line, brigade ORDER BY ts) AS duty FROM gaps
),
legs AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER w) AS s,
           6371000e0 * sqrt(power((radians(lon) - radians(lag(lon) OVER w)) * cos((radians(lag(lat) OVER w) + radians(lat)) / 2), 2)
                            + power(radians(lat) - radians(lag(lat) OVER w), 2)) AS m
    FROM dealt WINDOW w AS (PARTITION BY line, brigade, duty, vehicle ORDER BY ts, lat, lon)
)
SELECT line, brigade, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT vehicle) AS vehicles,
       first(vehicle ORDER BY ts, vehicle) AS first_vehicle, first(vehicle ORDER BY ts DESC, vehicle) AS last_vehicle,
       CAST(coalesce(max(gap) FILTER (gap <= 10800), 0) AS BIGINT) AS longest_gap_s,
       coalesce(sum(m) FILTER (s > 0 AND m / s <= 33.3), 0) / 1000 AS km
FROM legs GROUP BY line, brigade, duty
