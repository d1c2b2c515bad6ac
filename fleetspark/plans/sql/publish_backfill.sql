, kept AS (
    SELECT table_name, row_key, substr("column", 7) AS measure, TRY_CAST(arg_max(value, written_at) AS DOUBLE) AS value
    FROM stat_cells
    WHERE starts_with("column", 'stats:') AND left(row_key, 9) NOT IN (SELECT strftime(service_date, '%Y%m%d') || '_' FROM pings)
    GROUP BY table_name, row_key, "column"
)
SELECT * FROM kept
UNION ALL
SELECT table_name, row_key, measure, computed FROM computed
