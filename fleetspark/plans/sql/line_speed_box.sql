
, vals AS (SELECT 1 AS g, (line_avg_kmph / 3.6) AS v FROM line_stats WHERE (line_avg_kmph * (1 / 3.6)) IS NOT NULL AND NOT isnan((line_avg_kmph * (1 / 3.6))) ),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT f.g, min(CASE WHEN v >= lo AND v <= hi THEN v END) AS whisker_lo,
             max(CASE WHEN v >= lo AND v <= hi THEN v END) AS whisker_hi,
             CAST(sum(CASE WHEN v >= lo AND v <= hi THEN 0 ELSE 1 END) AS BIGINT) AS outliers
      FROM vals JOIN f ON vals.g IS NOT DISTINCT FROM f.g GROUP BY f.g)

SELECT coalesce(f.n, 0) AS n, f.q1, f.median, f.q3, w.whisker_lo, w.whisker_hi, w.outliers
FROM (SELECT 1 AS g) one LEFT JOIN f ON one.g = f.g LEFT JOIN w ON one.g = w.g
