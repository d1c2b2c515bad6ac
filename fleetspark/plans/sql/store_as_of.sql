-- standalone
WITH span AS (SELECT min(written_at) + (max(written_at) - min(written_at)) / 2 AS t FROM stat_cells)
SELECT table_name, row_key, "column", arg_max(value, written_at) AS value
FROM stat_cells, span WHERE written_at <= span.t GROUP BY ALL
