-- standalone
WITH latest AS (
    SELECT table_name, row_key, "column", arg_max(value, written_at) AS value
    FROM stat_cells GROUP BY ALL
)
SELECT table_name, row_key, map_from_entries(list((regexp_extract("column", '^[^:]*:(.*)$', 1), value))) AS record
FROM latest GROUP BY ALL
