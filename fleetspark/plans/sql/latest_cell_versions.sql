-- standalone
SELECT table_name, row_key, "column", arg_max(value, written_at) AS value,
       timezone('UTC', max(written_at)) AS written_at, count(*) AS versions
FROM stat_cells GROUP BY ALL
