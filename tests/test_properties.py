"""Properties over the small data folder: counts kept, totals agree, order does not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import stats, summaries
from fleetspark.operators.enrich import enrich_segments
from fleetspark.operators.weather_join import join_hourly_weather
from fleetspark.plans import inputs
from fleetspark.plans.reports import banded


@pytest.fixture(scope="module")
def segs(spark, small_dir):
    return enrich_segments(inputs.pings(spark, small_dir)).checkpoint(eager=True)


def test_enrichment_keeps_every_row(spark, small_dir, segs):
    assert segs.count() == inputs.pings(spark, small_dir).count()


def test_distance_symmetric_and_non_negative(segs):
    from fleetspark.functions.geo import equirectangular_m, haversine_m
    for fn in (equirectangular_m, haversine_m):
        d = segs.select(fn(F.col("prev_lat"), F.col("lat"), F.col("prev_lon"), F.col("lon")).alias("a"),
                        fn(F.col("lat"), F.col("prev_lat"), F.col("lon"), F.col("prev_lon")).alias("b"))
        bad = d.where((F.col("a") < 0) | (F.abs(F.col("a") - F.col("b")) > 1e-6 * F.greatest(F.lit(1.0), F.col("a"))))
        assert bad.count() == 0


def test_result_ignores_input_order(spark, small_dir, segs):
    shuffled = inputs.pings(spark, small_dir).orderBy(F.rand(11)).repartition(5)
    a = stats.vehicle_stats(segs)
    b = stats.vehicle_stats(enrich_segments(shuffled))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_vehicle_and_line_totals_agree(segs):
    veh = stats.vehicle_stats(segs)
    lines = stats.line_stats(veh)
    t1 = veh.agg(F.sum("total_km"), F.sum("total_h")).first()
    t2 = lines.agg(F.sum("line_total_km"), F.sum("line_total_h")).first()
    assert abs(t1[0] - t2[0]) < 1e-6 and abs(t1[1] - t2[1]) < 1e-6


def test_weather_tables_share_totals(spark, small_dir, segs):
    joined = join_hourly_weather(segs, inputs.hourly_weather(spark, small_dir))
    totals = [t.agg(F.sum("total_km"), F.sum("total_h")).first() for t in
              (stats.vehicle_condition_stats(joined), stats.vehicle_rain_stats(joined),
               stats.vehicle_wind_stats(joined))]
    direct = joined.agg(F.sum("delta_m") / 1000, F.sum("delta_s") / 3600).first()
    for t in totals:
        assert abs(t[0] - direct[0]) < 1e-6 and abs(t[1] - direct[1]) < 1e-6


def test_histogram_counts_sum_to_values(spark, small_dir, segs):
    joined = join_hourly_weather(segs, inputs.hourly_weather(spark, small_dir))
    rows = banded(summaries.drop_missing(stats.vehicle_condition_stats(joined), "avg_kmph"))
    n = dict(rows.groupBy("band").count().collect())
    hist = summaries.histogram(rows, "avg_kmph", ["band"])
    assert dict(hist.groupBy("band").agg(F.sum("count")).collect()) == n
    assert set(hist.groupBy("band").count().select("count").toPandas()["count"]) == {10}
