, observed AS (
    SELECT date + to_hours(hour) AS obs_at, prcp FROM hourly
),
rained AS (
    SELECT obs_at, max(CASE WHEN prcp > 0 THEN obs_at END) OVER (ORDER BY obs_at) AS rain_at FROM observed
),
driven AS (
    SELECT s.line, hour(s.ts) AS hour, s.delta_m, s.delta_s,
           coalesce(least(date_diff('hour', o.rain_at, o.obs_at), 7), 7) AS hours_since_rain
    FROM segments s ASOF JOIN rained o ON date_trunc('hour', s.ts) >= o.obs_at
    WHERE s.line IS NOT NULL AND s.delta_s BETWEEN 1 AND 900 AND s.speed_mps <= 33.3
      AND NOT (s.lat = 0 AND s.lon = 0) AND NOT (s.prev_lat = 0 AND s.prev_lon = 0)
      AND date_diff('hour', o.obs_at, date_trunc('hour', s.ts)) <= 3
),
usual AS (
    SELECT line, hour, sum(delta_m) / sum(delta_s) AS mps FROM driven WHERE hours_since_rain = 7 GROUP BY ALL
)
SELECT CAST(hours_since_rain AS INTEGER) AS hours_since_rain, count(*) AS segments, 3.6 * sum(delta_m) / sum(delta_s) AS kmph,
       CASE WHEN sum(delta_s * mps) <> 0 THEN sum(delta_m) FILTER (mps IS NOT NULL) / sum(delta_s * mps) END AS speed_index
FROM driven LEFT JOIN usual USING (line, hour)
GROUP BY hours_since_rain
