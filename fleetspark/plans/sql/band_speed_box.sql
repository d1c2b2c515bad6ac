
, vals AS (SELECT CASE WHEN coco <= 2 THEN 'best' WHEN coco <= 5 THEN 'average' WHEN coco IS NOT NULL AND NOT isnan(coco) THEN 'worst' END AS g, avg_kmph AS v FROM with_speed WHERE avg_kmph IS NOT NULL AND NOT isnan(avg_kmph) AND (CASE WHEN coco <= 2 THEN 'best' WHEN coco <= 5 THEN 'average' WHEN coco IS NOT NULL AND NOT isnan(coco) THEN 'worst' END) IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT f.g, min(CASE WHEN v >= lo AND v <= hi THEN v END) AS whisker_lo,
             max(CASE WHEN v >= lo AND v <= hi THEN v END) AS whisker_hi,
             CAST(sum(CASE WHEN v >= lo AND v <= hi THEN 0 ELSE 1 END) AS BIGINT) AS outliers
      FROM vals JOIN f ON vals.g IS NOT DISTINCT FROM f.g GROUP BY f.g)

SELECT f.g AS band, f.n, f.q1, f.median, f.q3, w.whisker_lo, w.whisker_hi, w.outliers FROM f JOIN w ON f.g = w.g
