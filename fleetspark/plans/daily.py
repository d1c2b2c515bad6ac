"""Daily statistics jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import stats
from fleetspark.plans import inputs
from fleetspark.plans.inputs import MAIN_STATION


def vehicle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, time and speed per service day, line, vehicle and brigade."""
    return stats.vehicle_stats(inputs.segments(spark, data_dir))


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and day: totals and the mean of non-zero vehicle speeds."""
    return stats.line_stats(vehicle_stats(spark, data_dir))


def vehicle_condition_stats(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Distance, time and speed per vehicle-day and weather condition code (null code its own group)."""
    return stats.vehicle_condition_stats(inputs.joined(spark, data_dir, station))


def vehicle_rain_stats(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Distance, time and speed per vehicle-day, rainy and dry hours apart."""
    return stats.vehicle_rain_stats(inputs.joined(spark, data_dir, station))


def vehicle_wind_stats(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Distance, time and speed per vehicle-day and wind band."""
    return stats.vehicle_wind_stats(inputs.joined(spark, data_dir, station))


def line_rain_stats(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Per line, day and rain flag: total and mean distance, mean time, mean non-zero speed."""
    return stats.line_rain_stats(vehicle_rain_stats(spark, data_dir, station))


def line_day_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ranked within each day by total distance; ties share a rank."""
    return stats.line_day_ranking(line_stats(spark, data_dir))


def line_rain_speed_delta(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Per line and day with rainy and dry hours: wet minus dry mean speed."""
    return stats.line_rain_speed_delta(line_rain_stats(spark, data_dir, station))


def hourly_line_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments, distance, time and speed per line and hour of day over the whole period."""
    return stats.hourly_line_speed(inputs.segments(spark, data_dir))


def daily_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service day: distinct vehicles and lines, reports, repeated reports, distance and hours."""
    return stats.daily_fleet_summary(inputs.segments(spark, data_dir, keep=("time",)))


def processed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per service day of both ping tables, counted from the pings themselves."""
    return stats.processed_row_count(inputs.pings(spark, data_dir))


def join_hourly_weather(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Segments with the weather of their later ping's hour, rain flag and wind band."""
    return inputs.joined(spark, data_dir, station)


def drop_missing_speed(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Vehicle-by-condition rows that have a speed (zeros kept)."""
    from fleetspark.operators.summaries import drop_missing
    return drop_missing(vehicle_condition_stats(spark, data_dir, station), "avg_kmph")
