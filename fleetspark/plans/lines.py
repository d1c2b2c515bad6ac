"""Jobs about lines as a whole: bunching, speeds over periods, and weather at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import areas, bunching, detours, duties, rain, speed_sketches
from fleetspark.operators.enrich import add_segment_measures
from fleetspark.operators.quality import plausible_segments
from fleetspark.operators.weather_join import join_latest_weather
from fleetspark.plans import inputs
from fleetspark.plans.inputs import MAIN_STATION
from fleetspark.session import checkpoint_root, scratch_path, stored


def line_bunching(spark: SparkSession, data_dir: str, radius_m: float = 300.0, minutes_on_end: int = 3) -> DataFrame:
    """Per line and day, the share of driving time that its buses travel bunched together."""
    checkpoint_root(spark)
    return bunching.line_bunching(inputs.segments(spark, data_dir), radius_m, minutes_on_end)


def write_speed_summaries(spark: SparkSession, data_dir: str, path: str) -> None:
    """Summaries of every service day, to a new folder a day under ``path``.

    Repeated pings only add segments without duration, which don't count.
    """
    segments = plausible_segments(inputs.segments(spark, data_dir)).where(F.col("line").isNotNull())
    (speed_sketches.daily_speed_summaries(segments).write.mode("errorifexists")
     .partitionBy("service_date").parquet(path))


def line_period_speeds(spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                       summaries: str | None = None) -> DataFrame:
    """Each line's typical speeds and number of vehicles from ``first`` to ``last``.

    They are read from the stored ``summaries``; without a folder of them, all
    days are summarised first.
    """
    if summaries is None:
        summaries = scratch_path(spark, "speed-summaries")
        write_speed_summaries(spark, data_dir, summaries)
    return speed_sketches.line_period_speeds(spark.read.parquet(summaries), first, last)


def latest_weather_segments(spark: SparkSession, data_dir: str, station: str = MAIN_STATION,
                            max_age_s: int = 3 * 3600) -> DataFrame:
    """Every segment with the station's latest observed hour, also where its own hour is missing.

    An hour counts as observed from its start on and for ``max_age_s`` seconds.
    """
    hourly = inputs.hourly_weather(spark, data_dir, station)
    start = F.timestamp_seconds(F.unix_timestamp(F.col("date").cast("timestamp")) + F.col("hour") * 3600)
    seen = hourly.select(start.alias("obs_ts"), "prcp", "coco", "wind_speed")
    return join_latest_weather(inputs.segments(spark, data_dir), seen, max_age_s).select(
        "service_date", "line", "vehicle", "brigade", "ts", "delta_s", "delta_m", "weather.*")


def write_placed_segments(spark: SparkSession, data_dir: str, path: str) -> None:
    """The segments of all days between placed pings, laid out by position, to a new folder."""
    areas.write_by_position(areas.placed_segments(inputs.pings(spark, data_dir)), path, derive=add_segment_measures)


def area_passages(spark: SparkSession, data_dir: str, lat_min: float = 52.225, lat_max: float = 52.235, lon_min: float = 21.0,
                  lon_max: float = 21.02, stored: str | None = None) -> DataFrame:
    """Every passage of a vehicle through an area, bounds included.

    They are read from the segments ``stored`` by position; without such a
    folder, they are written to one first.
    """
    if stored is None:
        stored = scratch_path(spark, "placed-segments")
        write_placed_segments(spark, data_dir, stored)
    return areas.area_passages(spark.read.parquet(stored), (lat_min, lat_max), (lon_min, lon_max))


def line_detours(spark: SparkSession, data_dir: str, one_in: int = 10, paths: str | None = None) -> DataFrame:
    """Where vehicles left their line's usual path and came back.

    The usual paths of this period, with the number of trips per cell, are
    written to the new folder ``paths``.
    """
    paths = paths or scratch_path(spark, "usual-paths")
    # Read for the paths, the marks and the order of pings.
    celled = stored(detours.with_cells(areas.placed_pings(inputs.pings(spark, data_dir))), "celled-pings")
    detours.usual_paths(celled, one_in).write.mode("errorifexists").parquet(paths)
    return detours.detours(celled, spark.read.parquet(paths))


def vehicle_day_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and path length of each vehicle's service day, GPS jumps left out."""
    return areas.vehicle_day_shapes(inputs.segments(spark, data_dir))


def rain_slow_spots(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Speed per map cell in rainy and in dry hours."""
    return rain.rain_slow_spots(inputs.segments(spark, data_dir), inputs.hourly_weather(spark, data_dir, station))


def rain_aftermath(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """How long buses stay slow after rain, against dry streets on the same line at the same hour."""
    return rain.rain_aftermath(inputs.segments(spark, data_dir), inputs.hourly_weather(spark, data_dir, station))


def duty_log(spark: SparkSession, data_dir: str, gap_s: int = 10800) -> DataFrame:
    """Every duty of every line: its span, vehicles, longest silence and distance."""
    checkpoint_root(spark)
    return duties.duty_log(inputs.pings(spark, data_dir), gap_s)
