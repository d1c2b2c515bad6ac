, timed AS (
    SELECT *, lag(line) OVER w AS pl, lag(brigade) OVER w AS pb, lag(1) OVER w AS present
    FROM segments WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY service_date, vehicle
                 ORDER BY ts NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, line NULLS FIRST,
                          brigade NULLS FIRST, polled_at NULLS FIRST, batch_id NULLS FIRST)
),
starts AS (
    SELECT *, CASE WHEN present IS NULL OR line IS DISTINCT FROM pl OR brigade IS DISTINCT FROM pb
                   THEN 1 ELSE 0 END AS st
    FROM timed
),
numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY service_date, vehicle
                            ORDER BY ts NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, line NULLS FIRST,
                                     brigade NULLS FIRST, polled_at NULLS FIRST, batch_id NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
    FROM starts
)
SELECT service_date, vehicle, CAST(run_no AS INTEGER) AS run_no, max(line) AS line, max(brigade) AS brigade,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
       coalesce(sum(CASE WHEN st = 0 THEN delta_m END), 0) / 1000e0 AS km
FROM numbered GROUP BY service_date, vehicle, run_no
