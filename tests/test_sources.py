"""Sources: drifting Avro day directories, weather CSV exports, condition reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fleetspark.plans import jobs
from fleetspark.sources.pings import read_avro_day
from fleetspark.sources.segments import SegmentStore
from fleetspark.sources.weather import read_weather_csv, write_weather_csv

COLUMNS = "batch_id long, polled_at timestamp, line string, vehicle string, brigade string, time string, lat double"


def _avro_writer(df, path, **options):
    df.write.format("org.apache.spark.sql.avro.AvroFileFormat").options(**options).save(path)


def test_avro_day_with_drifting_longitude(spark, tmp_out):
    polled = dt.datetime(2024, 5, 13, 3)
    as_double = spark.createDataFrame([(1, polled, "1", "v", "1", "2024-05-13 05:00:00", 52.0, 21.5)],
                                      COLUMNS + ", lon double")
    as_int = spark.createDataFrame([(2, polled, "1", "v", "1", "2024-05-13 05:00:10", 52.0, 21)], COLUMNS + ", lon int")
    _avro_writer(as_double, f"{tmp_out}/day/a")
    _avro_writer(as_int, f"{tmp_out}/day/b")
    rows = {r.batch_id: r.lon for r in read_avro_day(spark, f"{tmp_out}/day/*", dt.date(2024, 5, 13)).collect()}
    assert rows == {1: 21.5, 2: 21.0}
    empty = read_avro_day(spark, f"{tmp_out}/missing", dt.date(2024, 5, 13))
    assert empty.count() == 0 and "lon" in empty.columns


def test_avro_day_with_the_feeds_own_names(spark, tmp_out):
    """Made-up reports with a longitude that is a union of double and int, as the feed writes it."""
    fields = [{"name": n, "type": ["null", t]} for n, t in
              (("Lines", "string"), ("VehicleNumber", "string"), ("Brigade", "string"), ("Time", "string"), ("Lat", "double"))]
    schema = {"type": "record", "name": "report", "fields": [*fields, {"name": "Lon", "type": ["double", "int"]}]}
    rows = spark.createDataFrame(
        [("1", "v", "2", "2024-05-13 05:00:00", 52.0, (21.5, None)), ("1", "v", "2", "2024-05-13 05:00:10", 52.0, (None, 21))],
        "Lines string, VehicleNumber string, Brigade string, Time string, Lat double, Lon struct<member0: double, member1: int>")
    _avro_writer(rows, f"{tmp_out}/day", avroSchema=json.dumps(schema))
    day = dt.date(2024, 5, 13)
    got = read_avro_day(spark, f"{tmp_out}/day", day)
    assert sorted(map(tuple, got.select("service_date", "line", "vehicle", "brigade", "time", "lat", "lon").collect())) == [
        (day, "1", "v", "2", "2024-05-13 05:00:00", 52.0, 21.5), (day, "1", "v", "2", "2024-05-13 05:00:10", 52.0, 21.0)]
    written = jobs.enrich_day_write(spark, "", day, SegmentStore(spark, f"{tmp_out}/segments"), f"{tmp_out}/day")
    assert written.rows == 2


def test_one_avro_file_without_a_reported_column_is_an_error(spark, tmp_out):
    """Never nulls, whichever file the column names are taken from; and the day doesn't count as written."""
    polled, day = dt.datetime(2024, 5, 13, 3), dt.date(2024, 5, 13)
    whole = spark.createDataFrame([(1, polled, "1", "v", "1", "2024-05-13 05:00:00", 52.0, 21.5)] * 3, COLUMNS + ", lon double")
    for name in "abc":
        _avro_writer(whole, f"{tmp_out}/day/{name}")
    _avro_writer(whole.drop("lat"), f"{tmp_out}/day/d")
    store = SegmentStore(spark, f"{tmp_out}/segments")
    with pytest.raises(Exception, match="(?i)required field lat|no column lat"):
        jobs.enrich_day_write(spark, "", day, store, f"{tmp_out}/day/*")
    assert store.complete_days() == set()


def test_avro_files_without_a_known_column_are_an_error(spark, tmp_out):
    _avro_writer(spark.range(1).toDF("other"), f"{tmp_out}/day")
    with pytest.raises(ValueError, match="other"):
        read_avro_day(spark, f"{tmp_out}/day", dt.date(2024, 5, 13))


def test_weather_csv_round_trip_keeps_codes(spark, tmp_out):
    from fleetspark import schemas
    row = [dt.date(2024, 5, 13), 7] + [None] * len(schemas.WEATHER_MEASURES)
    row[-1] = 2.0  # coco
    df = spark.createDataFrame([tuple(row)], schemas.WEATHER_HOURLY)
    back = read_weather_csv(spark, write_weather_csv(df, f"{tmp_out}/wx")).first()
    assert back.coco == 2.0 and back.hour == 7 and back.prcp is None
