"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from fleetspark.plans import inputs, reports


def test_line_speed_quartiles_within_rank_error(spark, small_dir):
    approx = reports.approx_line_speed_quantiles(spark, small_dir).toPandas()
    segs = inputs.segments(spark, small_dir).where(F.col("speed_mps").isNotNull()).select(
        "service_date", "line", "speed_mps").toPandas()
    for _, row in approx.iterrows():
        vals = segs[(segs.service_date == row.service_date)
                    & ((segs.line == row.line) if row.line is not None else segs.line.isna())].speed_mps
        vals = sorted(vals)
        assert len(vals) == row.n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks, (row.line, p)
            assert min(abs(r - p * row.n) for r in ranks) <= 0.01 * row.n + 1


def test_distinct_vehicles_within_five_percent(spark, small_dir):
    est = reports.approx_distinct_vehicles(spark, small_dir).toPandas()
    exact = (inputs.pings(spark, small_dir).where(F.col("line").isNotNull())
             .groupBy("service_date", "line").agg(F.count_distinct("vehicle").alias("n")).toPandas())
    both = pd.merge(est, exact, on=["service_date", "line"])
    assert len(both) == len(exact) == len(est)
    ok = (both.vehicles_est - both.n).abs() <= 0.05 * both.n.clip(lower=1)
    assert ok.mean() >= 0.95


def test_approximate_band_box_agrees_with_exact(spark, small_dir):
    a = {r.band: r for r in reports.approx_band_speed_box(spark, small_dir).collect()}
    e = {r.band: r for r in reports.band_speed_box(spark, small_dir).collect()}
    assert a.keys() == e.keys()
    for band in e:
        assert a[band].n == e[band].n
