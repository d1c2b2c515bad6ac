"""Shared inputs of the jobs: pings, segments, hourly weather and the cell store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.enrich import enrich_segments
from fleetspark.operators.weather_join import join_hourly_weather
from fleetspark.session import require_utc
from fleetspark.sources.pings import read_pings, table_paths
from fleetspark.sources.weather import read_weather_obs, weather_hourly_latest

# The city's main weather station.
MAIN_STATION = "wx0117"


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ping tables, drift longitude repaired, repeats kept."""
    require_utc(spark)
    return read_pings(spark, table_paths(data_dir))


def first_service_day(spark: SparkSession, data_dir: str) -> dt.date:
    """The earliest service day present in the pings (a single scalar)."""
    row = pings(spark, data_dir).agg(F.min("service_date").alias("d")).first()
    return row["d"]


def resolve_day(spark: SparkSession, data_dir: str, day) -> dt.date:
    if day is None:
        return first_service_day(spark, data_dir)
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    return day


def segments(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Segments of every service day present in the pings."""
    return enrich_segments(pings(spark, data_dir), keep=keep)


def weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    require_utc(spark)
    return read_weather_obs(spark, f"{data_dir}/weather_obs.parquet")


def hourly_weather(spark: SparkSession, data_dir: str, station: str = MAIN_STATION,
                   year: int | None = None) -> DataFrame:
    return weather_hourly_latest(weather_obs(spark, data_dir), station, year)


def joined(spark: SparkSession, data_dir: str, station: str = MAIN_STATION,
           segs: DataFrame | None = None) -> DataFrame:
    """Segments joined with the station's hourly weather."""
    segs = segments(spark, data_dir) if segs is None else segs
    return join_hourly_weather(segs, hourly_weather(spark, data_dir, station))


def stat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetspark.operators.cells import read_cells
    require_utc(spark)
    return read_cells(spark, f"{data_dir}/stat_cells.parquet")
