, celled AS (
    SELECT DISTINCT service_date, vehicle, line, ts, lat, lon, CAST(floor(lat * 200) AS BIGINT) AS y, CAST(floor(lon * 200) AS BIGINT) AS x
    FROM parsed
    WHERE vehicle IS NOT NULL AND line IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
      AND date_diff('day', CAST(ts AS DATE), service_date) IN (0, 1)
),
trips AS (SELECT line, count(DISTINCT (service_date, vehicle)) AS n FROM celled GROUP BY line),
path AS (
    SELECT line, y, x FROM celled JOIN trips USING (line)
    GROUP BY line, y, x, n HAVING count(DISTINCT (service_date, vehicle)) >= greatest(3, n / 10e0)
),
marked AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM path p WHERE p.line = c.line AND p.y BETWEEN c.y - 1 AND c.y + 1 AND p.x BETWEEN c.x - 1 AND c.x + 1) AS off
    FROM celled c
),
ordered AS (
    SELECT *, lag(ts) OVER w AS ts0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lead(ts) OVER w AS ts1,
           sum(CASE WHEN off THEN 0 ELSE 1 END) OVER w AS run, row_number() OVER w AS place
    FROM marked WINDOW w AS (PARTITION BY service_date, vehicle, line ORDER BY ts, lat, lon)
)
SELECT service_date, vehicle, line, arg_min_null(ts0, place) AS left_ts, arg_min_null(lat0, place) AS left_lat,
       arg_min_null(lon0, place) AS left_lon, arg_max_null(ts1, place) AS back_ts, count(DISTINCT (y, x)) AS cells
FROM ordered WHERE off GROUP BY service_date, vehicle, line, run
HAVING count(DISTINCT (y, x)) >= 3 AND left_ts IS NOT NULL AND back_ts IS NOT NULL
