"""Edge cases of single operators: repair, parsing, elapsed time, bands, boxes, histograms, days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetspark import schemas
from fleetspark.functions.timefmt import parse_ping_time
from fleetspark.functions.weather import condition_band, rain_flag, wind_band
from fleetspark.operators import summaries
from fleetspark.operators.enrich import previous_ping
from fleetspark.plans.jobs import previous_local_day
from fleetspark.sources.pings import repair_union_coordinate, union_ping_batches
from fleetspark.sources.weather import latest_per_hour
from tests.conftest import approx


def test_union_longitude_repair(spark):
    rows = [(1, Row(member0=21.5, member1=None)), (2, Row(member0=None, member1=21)),
            (3, Row(member0=None, member1=None)), (4, None)]
    df = spark.createDataFrame(rows, "id int, lon struct<member0: double, member1: int>")
    got = dict(repair_union_coordinate(df).select("id", "lon").collect())
    assert got == {1: 21.5, 2: 21.0, 3: None, 4: None}
    clean = spark.createDataFrame([(1, 21.5)], "id int, lon double")
    assert repair_union_coordinate(clean) is clean


def test_union_keeps_every_row(spark):
    clean = spark.createDataFrame([(1, None, None, None, None, None, None, 52.0, 21.0)] * 2, schemas.PINGS)
    drift = spark.createDataFrame([(2, None, None, None, None, None, None, 52.0, Row(member0=None, member1=21))],
                                  schemas.PINGS_DRIFT)
    out = union_ping_batches(clean, drift)
    assert out.count() == 3 and out.schema["lon"].dataType.typeName() == "double"


def test_strict_time_parse(spark):
    texts = ["2024-05-13 05:38:53", "x", None, "", "null", "2024-05-13T05:38:53", "2024-05-13 05:38:53.000",
             " 2024-05-13 05:38:53", "2024-05-13 05:38:53 ", "2024-02-30 10:00:00", "1970-01-01 01:00:00",
             # A made-up feed error message standing in for corrupted time text.
             "feed error: upstream position service returned no timestamp " * 5]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ping_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 5, 13, 5, 38, 53)
    assert got[10] == dt.datetime(1970, 1, 1, 1, 0)
    assert all(g is None for i, g in enumerate(got) if i not in (0, 10))


def test_time_parse_takes_nothing_else_that_a_cast_would(spark):
    texts = ["2024-05-13 05:38:53\n", "2024-05-13 05:38:0Z", "+024-05-13 05:38:53", "2024-05-13 24:00:00", "2024-05-13 05:38:60"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ping_time(F.col("t")).alias("ts"))
    assert parsed.where("ts IS NOT NULL").count() == 0
    assert "gettimestamp" not in parsed._jdf.queryExecution().executedPlan().toString().lower()


def test_elapsed_seconds_ignore_daylight_saving(spark):
    # 01:59 to 03:00 on the spring change in Warsaw is 61 wall-clock minutes.
    rows = [(1, None, dt.date(2023, 3, 26), "1", "v", "1", "2023-03-26 01:59:00", 52.0, 21.0),
            (2, None, dt.date(2023, 3, 26), "1", "v", "1", "2023-03-26 03:00:00", 52.0, 21.0)]
    from fleetspark.operators.enrich import enrich_segments
    seg = enrich_segments(spark.createDataFrame(rows, schemas.PINGS)).where(F.col("batch_id") == 2).first()
    assert seg["delta_s"] == 3660


def test_sequence_restarts_each_service_day(spark):
    rows = [(1, None, dt.date(2024, 5, 13), "1", "v", "1", "2024-05-13 23:50:00", 52.0, 21.0),
            (2, None, dt.date(2024, 5, 14), "1", "v", "1", "2024-05-14 00:10:00", 52.1, 21.0),
            (3, None, dt.date(2024, 5, 14), "1", "v", "1", "2024-05-13 23:55:00", 52.1, 21.0)]
    prev = {r.batch_id: r.prev_ts for r in previous_ping(spark.createDataFrame(rows, schemas.PINGS)).collect()}
    assert prev[1] is None and prev[3] is None and prev[2] == dt.datetime(2024, 5, 13, 23, 55)


def test_previous_local_day():
    assert previous_local_day(dt.datetime(2023, 1, 1, 23, 30, tzinfo=dt.timezone.utc), "Europe/Warsaw") \
        == dt.date(2023, 1, 1)


def test_weather_labels(spark):
    codes = spark.createDataFrame([(2.0,), (3.0,), (5.0,), (6.0,), (None,), (float("nan"),)], "c double")
    assert [r[0] for r in codes.select(condition_band(F.col("c"))).collect()] == \
        ["best", "average", "average", "worst", None, None]
    prcp = spark.createDataFrame([(0.0,), (0.1,), (None,), (float("nan"),)], "p double")
    assert [r[0] for r in prcp.select(rain_flag(F.col("p"))).collect()] == [0, 1, 0, 0]
    wind = spark.createDataFrame([(10.0,), (20.0,), (39.9,), (40.0,), (None,)], "w double")
    assert [r[0] for r in wind.select(wind_band(F.col("w"))).collect()] == \
        ["calm", "moderate", "moderate", "strong", None]


def test_latest_export_wins(spark):
    t = dt.datetime(2024, 5, 10, 10)
    measures = [None] * len(schemas.WEATHER_MEASURES)
    old = ("S", t, dt.datetime(2024, 5, 10, 12), *measures)
    new = ("S", t, dt.datetime(2024, 5, 11, 4), *measures)
    rows = [old, new, new]
    df = spark.createDataFrame(rows, schemas.WEATHER_OBS).withColumn("prcp", F.when(
        F.col("fetched_at") == dt.datetime(2024, 5, 11, 4), 0.7))
    got = latest_per_hour(df).collect()
    assert len(got) == 1 and got[0]["prcp"] == 0.7


def test_box_summary(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(1, 10)) + [100]], "v double")
    r = summaries.box_summary(df, "v").first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.outliers) == (10, 3.25, 5.5, 7.75, 1.0, 9.0, 1)
    empty = summaries.box_summary(df.where(F.lit(False)), "v", keep_empty=True).collect()
    assert len(empty) == 1 and empty[0].n == 0 and empty[0].q1 is None


def test_histogram(spark):
    df = spark.createDataFrame([("a", float(v)) for v in list(range(1, 10)) + [100]], "g string, v double")
    counts = [r["count"] for r in summaries.histogram(df, "v", ["g"]).orderBy("bin").collect()]
    assert counts == [9, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    same = spark.createDataFrame([("a", 5.0), ("a", 5.0)], "g string, v double")
    rows = summaries.histogram(same, "v", ["g"]).orderBy("bin").collect()
    assert approx(rows[0].bin_lo, 4.5) and approx(rows[-1].bin_hi, 5.5)
    assert [r["count"] for r in rows] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
