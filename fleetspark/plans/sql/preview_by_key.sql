-- standalone
WITH p AS (SELECT max(substr(row_key, 1, 8)) || '_1' AS prefix FROM stat_cells),
latest AS (
    SELECT row_key, "column", arg_max(value, written_at) AS value
    FROM stat_cells, p WHERE table_name = 'veh_stats' AND starts_with(row_key, p.prefix) GROUP BY ALL
)
SELECT row_key, map_from_entries(list((regexp_extract("column", '^[^:]*:(.*)$', 1), value))) AS record
FROM latest GROUP BY ALL
ORDER BY row_key LIMIT 3
