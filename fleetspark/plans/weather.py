"""Weather jobs: hourly latest values, lookback exports and the labels derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.weather import condition_band as band_of
from fleetspark.functions.weather import rain_flag as rain_of
from fleetspark.functions.weather import wind_band as wind_of
from fleetspark.plans import inputs
from fleetspark.plans.inputs import MAIN_STATION
from fleetspark.session import scratch_path
from fleetspark.sources import weather as wx
from fleetspark.sources.marks import new_attempt_id


def default_run_time(obs: DataFrame) -> dt.datetime:
    """Midnight (wall clock) of the latest observed day: a run time inside the data."""
    latest = obs.agg(F.max("obs_ts").alias("t")).first()["t"]
    return dt.datetime.combine(latest.date(), dt.time())


def weather_hourly_latest(spark: SparkSession, data_dir: str, station: str = MAIN_STATION,
                          year: int | None = None, export_root: str | None = None) -> DataFrame:
    """One row per hour of the station: the values of the most recent export, written as a file per year."""
    hourly = inputs.hourly_weather(spark, data_dir, station, year)
    path = f"{export_root or scratch_path(spark, 'weather-years')}/station={station}/run={new_attempt_id()}"
    (hourly.withColumn("year", F.year("date")).repartition("year").sortWithinPartitions("year", "date", "hour")
     .write.partitionBy("year").option("header", True).csv(path))
    return wx.read_weather_csv(spark, path).select("date", "hour", "prcp", "coco", "wind_speed", "temp")


def weather_lookback(spark: SparkSession, data_dir: str, station: str = MAIN_STATION,
                     as_of: dt.datetime | None = None, days: int = 7) -> DataFrame:
    """The station's export rows from ``days`` before the run time onwards, no upper bound."""
    obs = inputs.weather_obs(spark, data_dir)
    as_of = as_of or default_run_time(obs)
    return wx.as_wall_clock(wx.weather_lookback(obs, station, as_of, days))


def weather_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with date and hour first and the observation time dropped."""
    obs = inputs.weather_obs(spark, data_dir)
    return wx.weather_date_hour(obs, ("station", "fetched_at", "temp", "prcp", "wind_speed", "coco"))


def rain_flag(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The station's hourly precipitation with its rain flag."""
    hourly = inputs.hourly_weather(spark, data_dir, station)
    return hourly.select("date", "hour", "prcp", rain_of(F.col("prcp")).alias("rain"))


def wind_band(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The station's hourly wind speed with its wind band."""
    hourly = inputs.hourly_weather(spark, data_dir, station)
    return hourly.select("date", "hour", "wind_speed", wind_of(F.col("wind_speed")).alias("wind"))


def condition_band(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """The station's hourly condition code with its weather band."""
    hourly = inputs.hourly_weather(spark, data_dir, station)
    return hourly.select("date", "hour", "coco", band_of(F.col("coco")).alias("band"))


def refresh_weather_export(spark: SparkSession, data_dir: str, station: str = MAIN_STATION,
                           as_of: dt.datetime | None = None, export_root: str | None = None) -> DataFrame:
    """Export the station's weather from seven days before the run time, date and hour first.

    Each run writes a headed CSV of its own and then becomes the station's
    current export, in place of the one before.  Returns the current export.
    """
    obs = inputs.weather_obs(spark, data_dir)
    as_of = as_of or default_run_time(obs)
    root = export_root or scratch_path(spark, "weather-export")
    wx.publish_weather_export(wx.refresh_weather_export(obs, station, as_of, days=7), root, station)
    return wx.current_weather_export(spark, root, station)


def weather_revisions(spark: SparkSession, data_dir: str, station: str | None = None) -> DataFrame:
    """Station hours whose precipitation or condition code changed between exports."""
    return wx.weather_revisions(inputs.weather_obs(spark, data_dir), station)


def city_weather_hours(spark: SparkSession, data_dir: str, stations: list[str] | None = None,
                       export_root: str | None = None) -> DataFrame:
    """The city's hourly weather from all stations, so that an hour the main one misses isn't lost.

    Each calendar year is exported as a headed CSV that takes the place of that
    year's earlier one.  Returns the current exports of these years.
    """
    hourly = wx.city_weather_hours(inputs.weather_obs(spark, data_dir), stations)
    root = export_root or scratch_path(spark, "city-weather")
    current = spark.createDataFrame([], hourly.schema)
    for year in sorted(r.year for r in hourly.select(F.year("date").alias("year")).distinct().collect()):
        wx.publish_weather_export(hourly.where(F.year("date") == year), root, f"city-{year}", hourly.columns)
        current = current.unionByName(wx.current_weather_export(spark, root, f"city-{year}", hourly.schema))
    return current
