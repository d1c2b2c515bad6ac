-- standalone
WITH p AS (SELECT max(substr(row_key, 1, 8)) AS prefix FROM stat_cells),
latest AS (
    SELECT table_name, row_key, "column", arg_max(value, written_at) AS value
    FROM stat_cells, p WHERE starts_with(row_key, p.prefix)
      AND table_name IN ('veh_stats', 'line_stats', 'bus_weather_stats', 'bus_weather_wind_stats', 'bus_weather_line_stats')
    GROUP BY ALL
)
SELECT table_name, row_key, map_from_entries(list((regexp_extract("column", '^[^:]*:(.*)$', 1), value))) AS record
FROM latest GROUP BY ALL
