"""Rain jobs, duties, published history and the publication of all days, on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetspark import schemas
from fleetspark.operators import audit, duties, history, rain
from fleetspark.plans import analysis, inputs, jobs
from fleetspark.sources.store import CellStore

DAY = dt.date(2024, 5, 13)
HOURLY = "date date, hour int, prcp double, coco double, wind_speed double"
SEGMENTS = ("service_date date, line string, vehicle string, brigade string, ts timestamp, lat double, lon double, prev_lat double, "
            "prev_lon double, delta_s long, delta_m double, speed_mps double")
PINGS = "batch_id long, polled_at timestamp, service_date date, line string, vehicle string, brigade string, time string, lat double, lon double"


def segment(hour, metres, seconds=100, line="1", lat=52.2012, minute=30):
    ts = dt.datetime(2024, 5, 13, hour, minute)
    return DAY, line, "v", "1", ts, lat, 21.0012, lat, 21.001, seconds, metres, metres / seconds if seconds else None


def hours(spark, **prcp):
    return spark.createDataFrame([(DAY, int(h[1:]), p, None, None) for h, p in prcp.items()], HOURLY)


def test_hours_since_rain_bridges_missing_hours(spark):
    got = rain.hours_since_rain(hours(spark, h0=None, h1=0.4, h2=0.0, h3=None, h9=0.0, h10=1.0))
    midnight = (DAY - dt.date(1970, 1, 1)).days * 24
    assert {r.clock_hour - midnight: r.hours_since_rain for r in got.collect()} == {
        0: 7, 1: 0, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2, 9: 7, 10: 0, 11: 0, 12: 0, 13: 0}


def test_rain_aftermath_compares_with_dry_streets_of_the_line(spark):
    rows = [segment(1, 500.0), segment(0, 1000.0), segment(0, 1000.0, line="2"), segment(1, 100.0, line="2"), segment(1, 9.0, 901),
            segment(1, 9000.0), segment(1, 50.0, 0), segment(1, 70.0, line=None)]
    # The dry hour of day 1 is a day later.
    rows.append((*segment(1, 1000.0)[:4], dt.datetime(2024, 5, 14, 1, 5), *segment(1, 1000.0)[5:]))
    weather = hours(spark, h0=0.0, h1=2.0).union(
        spark.createDataFrame([(dt.date(2024, 5, 14), 1, 0.0, None, None)], HOURLY))
    got = {r.hours_since_rain: tuple(r)[1:] for r in rain.rain_aftermath(spark.createDataFrame(rows, SEGMENTS), weather).collect()}
    # Line 2 has no dry speed at that hour, so only line 1 counts in the index.
    assert got == {0: (2, pytest.approx(3.6 * 600 / 200), pytest.approx(0.5)), 7: (3, pytest.approx(36.0), pytest.approx(1.0))}


def test_rain_slow_spots_need_rainy_and_dry_segments(spark):
    rows = [segment(0, 1000.0), segment(1, 500.0), segment(1, 0.0), segment(1, 500.0, lat=10.0), segment(1, 500.0, lat=-0.001),
            segment(0, 0.0, lat=-0.001), segment(5, 500.0)]
    got = rain.rain_slow_spots(spark.createDataFrame(rows, SEGMENTS), hours(spark, h0=None, h1=0.1)).orderBy("cell_lat").collect()
    assert [tuple(r) for r in got] == [(-1, 4200, 1, 1, pytest.approx(18.0), 0.0, None),
                                       (10440, 4200, 2, 1, pytest.approx(9.0), pytest.approx(36.0), pytest.approx(0.25))]


def ping(when, vehicle="a", line="N1", brigade="01", lat=52.0, day=DAY):
    return 1, dt.datetime(2024, 5, 13), day, line, vehicle, brigade, when, lat, 21.0


def test_duties_go_on_across_midnight_and_end_with_a_long_gap(spark, tmp_out):
    spark.sparkContext.setCheckpointDir(tmp_out)
    late = DAY + dt.timedelta(days=1)
    rows = [ping("2024-05-13 23:50:00", "b"), ping("2024-05-13 23:50:00", "a", " n1 ", "1"), ping("2024-05-14 00:10:00", "a", lat=52.01, day=late),
            ping("2024-05-14 00:10:00", "a", lat=52.01, day=late), ping("2024-05-13 23:50:00", "b", day=late),
            # Exactly the gap goes on, one second more ends the duty.
            ping("2024-05-14 03:10:00", "c", day=late), ping("2024-05-14 06:10:01", "c", brigade="001", day=late),
            # None of these counts.
            ping("1970-01-01 01:00:00"), ping("2024-05-13 12:00:00", brigade=" "), ping("2024-05-13 12:00:00", line=None),
            ping("2024-05-13 12:00:00", " "), ping(None), ping("2024-05-15 12:00:00"),
            # A brigade of zeros keeps one.
            ping("2024-05-13 12:00:00", brigade="00")]
    got = sorted(map(tuple, duties.duty_log(spark.createDataFrame(rows, PINGS)).collect()))
    at = lambda text: dt.datetime.fromisoformat(text)
    km = 6371 * 0.01 * 3.141592653589793 / 180
    assert got == [
        ("N1", "0", at("2024-05-13 12:00"), at("2024-05-13 12:00"), 1, "a", "a", 0, 0.0),
        ("N1", "1", at("2024-05-13 23:50"), at("2024-05-14 03:10"), 3, "a", "c", 10800, pytest.approx(km)),
        ("N1", "1", at("2024-05-14 06:10:01"), at("2024-05-14 06:10:01"), 1, "c", "c", 0, 0.0)]


def test_line_history_takes_the_newest_cells(spark):
    old, new = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
    km, kmph = "stats:TotalDistLine_km", "stats:AvgSpeedLine_kmph"
    rows = [("line_stats", "20240501_A_1", km, "5", old), ("line_stats", "20240501_A_1", km, "7", new), ("line_stats", "20240503_A_1", km, "None", new),
            ("line_stats", "20240503_A_1", kmph, "20", new), ("line_stats", "20240501_None", "id:Lines", "None", new),
            ("bus_weather_line_stats", "20240501_A_1_0", kmph, "30", new), ("bus_weather_line_stats", "20240501_A_1_1", kmph, "10", new),
            ("bus_weather_line_stats", "20240503_A_1_0", kmph, "90", new), ("bus_weather_line_stats", "20240501_B_1", kmph, "90", new),
            ("veh_stats", "20240501_A_1_1", km, "90", new), ("line_stats", "no date", km, "90", new)]
    got = {r.line: tuple(r)[1:] for r in history.line_history(spark.createDataFrame(rows, schemas.STAT_CELLS)).collect()}
    assert got == {"A_1": (dt.date(2024, 5, 1), dt.date(2024, 5, 3), 2, 7.0, 20.0, 1, 30.0, 10.0),
                   None: (dt.date(2024, 5, 1), dt.date(2024, 5, 1), 1, None, None, 0, None, None)}


def test_versions_without_a_value_remove_cells_of_all_tables_at_once(spark, tmp_out):
    base = spark.createDataFrame([("t", k, "stats:x", "1", dt.datetime(2024, 1, 1)) for k in "ab"], schemas.STAT_CELLS)
    store = CellStore(spark, f"{tmp_out}/cells", base=base)
    cells = spark.createDataFrame([("t", "a", "stats:x", None), ("u", "a", "stats:x", "2")], "table_name string, row_key string, column string, value string")
    store.publish_at_once("run", "d", cells, dt.datetime(2025, 1, 1))
    assert sorted(map(tuple, store.current().collect())) == [("t", "b", "stats:x", "1"), ("u", "a", "stats:x", "2")]


def test_backfill_leaves_nothing_for_the_audit(spark, small_dir, tmp_out):
    run = jobs.DayRun(spark, small_dir, f"{tmp_out}/run")
    days = [f"{r.service_date:%Y%m%d}_" for r in inputs.pings(spark, small_dir).select("service_date").distinct().collect()]
    others = ~F.substring("row_key", 1, 9).isin(days)
    rows = lambda frame: sorted(map(tuple, frame.collect()))
    kept = rows(run.cells.current().where(others))
    jobs.publish_all_days(run, "wx0117")
    first = run.cells.current()
    assert rows(first.where(others)) == kept != []
    assert first.where("column = 'meta:AnalysisDate'").where(~others).select("value").distinct().count() == 1
    tables = analysis.day_tables(run.segments.scan_all(), inputs.hourly_weather(spark, small_dir))
    published = audit.current_measures(first.where(~others)).withColumnRenamed("value", "stored")
    assert {r.status for r in audit.compare_measures(published, analysis.keyed_measures(tables)).select("status").distinct().collect()} == {"same"}
    lasting = lambda frame: rows(frame.where("column != 'meta:AnalysisDate'"))
    before = lasting(first)
    jobs.publish_all_days(run, "wx0117")
    assert lasting(run.cells.current()) == before
