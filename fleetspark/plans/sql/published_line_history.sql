, newest AS (
    SELECT table_name, row_key, "column", TRY_CAST(arg_max(value, written_at) AS DOUBLE) AS value
    FROM stat_cells GROUP BY table_name, row_key, "column"
),
lines AS (
    SELECT nullif(substr(row_key, 10), 'None') AS line, CAST(strptime(left(row_key, 8), '%Y%m%d') AS DATE) AS day,
           max(value) FILTER ("column" = 'stats:TotalDistLine_km') AS km, max(value) FILTER ("column" = 'stats:AvgSpeedLine_kmph') AS kmph
    FROM newest WHERE table_name = 'line_stats' GROUP BY row_key
),
rain AS (
    SELECT nullif(substr(row_key, 10, length(row_key) - 11), 'None') AS line, left(row_key, 8) AS day,
           max(value) FILTER (right(row_key, 1) = '0') AS dry, max(value) FILTER (right(row_key, 1) = '1') AS wet
    FROM newest WHERE table_name = 'bus_weather_line_stats' AND "column" = 'stats:AvgSpeedLine_kmph'
    GROUP BY ALL HAVING dry IS NOT NULL AND wet IS NOT NULL
),
rain_lines AS (
    SELECT line, count(*) AS rain_days, avg(dry) AS dry_kmph, avg(wet) AS wet_kmph FROM rain GROUP BY line
),
line_days AS (
    SELECT line, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days, sum(km) AS total_km, avg(kmph) AS avg_kmph
    FROM lines GROUP BY line
)
SELECT d.*, coalesce(rain_days, 0), dry_kmph, wet_kmph
FROM line_days d LEFT JOIN rain_lines r ON d.line IS NOT DISTINCT FROM r.line
