"""The hand-worked service day: segments, statistics, weather tables, reports and keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetspark.operators import cells as cellops
from fleetspark.operators import stats, summaries
from fleetspark.operators.enrich import enrich_segments
from fleetspark.operators.weather_join import join_hourly_weather
from fleetspark.plans import analysis
from fleetspark.plans.reports import banded
from fleetspark.sources.weather import weather_hourly_latest
from tests import golden
from tests.conftest import approx


def _segments(spark):
    return enrich_segments(golden.pings(spark))


def _hourly(spark):
    return weather_hourly_latest(golden.weather_obs(spark), "S1")


def test_segments(spark):
    rows = {r["batch_id"]: r for r in _segments(spark).collect()}
    assert len(rows) == len(golden.PINGS)
    for b, (ds, dm, sp) in golden.SEGMENTS.items():
        assert rows[b]["delta_s"] == ds, b
        assert approx(rows[b]["delta_m"], dm), b
        assert approx(rows[b]["speed_mps"], sp), b


def test_vehicle_and_line_stats(spark):
    veh = stats.vehicle_stats(_segments(spark))
    got = {(r.line, r.vehicle, r.brigade): (r.total_km, r.total_h, r.avg_kmph) for r in veh.collect()}
    assert set(got) == set(golden.VEHICLE_STATS)
    for k, exp in golden.VEHICLE_STATS.items():
        assert all(approx(a, b) for a, b in zip(got[k], exp)), k
    lines = {r.line: (r.line_total_km, r.line_total_h, r.line_avg_kmph) for r in stats.line_stats(veh).collect()}
    for k, exp in golden.LINE_STATS.items():
        assert all(approx(a, b) for a, b in zip(lines[k], exp)), k


def test_weather_tables(spark):
    joined = join_hourly_weather(_segments(spark), _hourly(spark))
    assert joined.count() == 10  # hour 12 has no weather
    cond = {(r.line, r.vehicle, r.brigade, r.coco): (r.total_km, r.total_h, r.avg_kmph)
            for r in stats.vehicle_condition_stats(joined).collect()}
    rain = {(r.line, r.vehicle, r.brigade, r.rain): (r.total_km, r.total_h, r.avg_kmph)
            for r in stats.vehicle_rain_stats(joined).collect()}
    wind = {(r.line, r.vehicle, r.brigade, r.wind): (r.total_km, r.total_h, r.avg_kmph)
            for r in stats.vehicle_wind_stats(joined).collect()}
    assert len(cond) == len(rain) == len(wind) == len(golden.WEATHER_STATS)
    for (line, veh, brig, coco, r, w), exp in golden.WEATHER_STATS.items():
        for table, key in ((cond, coco), (rain, r), (wind, w)):
            assert all(approx(a, b) for a, b in zip(table[(line, veh, brig, key)], exp)), (line, veh, key)
    lr = {(r.line, r.rain): (r.line_total_km, r.line_avg_km, r.line_avg_h, r.line_avg_kmph)
          for r in stats.line_rain_stats(stats.vehicle_rain_stats(joined)).collect()}
    for k, exp in golden.LINE_RAIN.items():
        assert all(approx(a, b) for a, b in zip(lr[k], exp)), k


def test_reports(spark):
    joined = join_hourly_weather(_segments(spark), _hourly(spark))
    with_speed = summaries.drop_missing(stats.vehicle_condition_stats(joined), "avg_kmph")
    means = summaries.mean_by(with_speed, "line", "total_km", "mean_km")
    top = [(r["rank"], r.line, r.mean_km) for r in summaries.top_k(means, "mean_km", "line").collect()]
    assert [t[1] for t in top] == ["180", "175"]
    assert approx(top[0][2], 1.111949) and approx(top[1][2], 0.847109)
    box = {r.band: r for r in summaries.box_summary(banded(with_speed), "avg_kmph", by=["band"]).collect()}
    assert set(box) == {"worst"}
    assert approx(box["worst"].q1, 7.823437) and approx(box["worst"].median, 15.646874)
    assert approx(box["worst"].q3, 20.197632)
    hist = summaries.histogram(banded(with_speed), "avg_kmph", by=["band"]).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [1, 0, 0, 0, 0, 0, 1, 0, 0, 1]


def test_row_keys(spark):
    segs = _segments(spark)
    tables = analysis.day_tables(segs, _hourly(spark))
    keys = {(r.table_name, r.row_key) for r in analysis.table_row_keys(tables).collect()}
    for expected in [("veh_stats", "20221231_175_1000_1"), ("line_stats", "20221231_175"),
                     ("bus_weather_stats", "20221231_175_7.0_1000_1"),
                     ("bus_weather_stats", "20221231_180_None_1000_2"),
                     ("bus_weather_wind_stats", "20221231_175_1000_1_moderate"),
                     ("bus_weather_line_stats", "20221231_175_1")]:
        assert expected in keys


def test_prefix_scan_is_plain_text(spark):
    segs = _segments(spark)
    lines = stats.line_stats(stats.vehicle_stats(segs))
    cells = cellops.encode_cells(lines, cellops.TABLES["line_stats"]).select(
        F.lit("line_stats").alias("table_name"), "row_key", "column", "value",
        F.current_timestamp().alias("written_at"))
    got = {r.row_key for r in cellops.scan_key_prefix(cells, "line_stats", "20221231_1").collect()}
    assert got == {"20221231_175", "20221231_180"}
    assert cellops.scan_key_prefix(cells, "line_stats", "20221231_%").count() == 0
