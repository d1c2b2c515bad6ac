
, vals AS (SELECT CASE WHEN coco <= 2 THEN 'best' WHEN coco <= 5 THEN 'average' WHEN coco IS NOT NULL AND NOT isnan(coco) THEN 'worst' END AS band, avg_kmph AS v FROM with_speed WHERE (CASE WHEN coco <= 2 THEN 'best' WHEN coco <= 5 THEN 'average' WHEN coco IS NOT NULL AND NOT isnan(coco) THEN 'worst' END) IS NOT NULL),
r AS (SELECT band, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals GROUP BY band),
b AS (SELECT band, lo, (hi - lo) / 10 AS w FROM r),
raw AS (SELECT vals.band, v, lo, w, least(10, greatest(1, CAST(floor((v - lo) / w) AS INTEGER) + 1)) AS rb
        FROM vals JOIN b USING (band)),
fixed AS (SELECT band, CASE WHEN rb > 1 AND v < lo + (rb - 1) * w THEN rb - 1
                            WHEN rb < 10 AND v >= lo + rb * w THEN rb + 1 ELSE rb END AS bin FROM raw),
counts AS (SELECT band, bin, count(*) AS cnt FROM fixed GROUP BY ALL),
grid AS (SELECT band, lo, w, CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM b)
SELECT grid.band, grid.bin, lo + (grid.bin - 1) * w AS bin_lo, lo + grid.bin * w AS bin_hi,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM grid LEFT JOIN counts ON grid.band = counts.band AND grid.bin = counts.bin
