, stored AS (
    SELECT table_name, row_key, substr("column", 7) AS measure, TRY_CAST(arg_max(value, written_at) AS DOUBLE) AS stored, true AS is_stored
    FROM stat_cells
    WHERE starts_with("column", 'stats:') AND left(row_key, 9) IN (SELECT strftime(service_date, '%Y%m%d') || '_' FROM pings)
    GROUP BY table_name, row_key, "column"
),
compared AS (
    SELECT table_name, row_key, measure, stored, computed,
           CASE WHEN is_stored IS NULL THEN 'unpublished' WHEN is_computed IS NULL THEN 'orphan'
                WHEN (stored IS NULL) <> (computed IS NULL) OR abs(stored - computed) > 1e-6 * greatest(abs(stored), abs(computed))
                THEN 'changed' END AS status
    FROM stored FULL JOIN computed USING (table_name, row_key, measure)
)
SELECT * FROM compared WHERE status IS NOT NULL
