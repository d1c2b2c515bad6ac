"""Model jobs: weather effects on speed, speed outliers, forecasts and rest clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import models
from fleetspark.plans import inputs
from fleetspark.plans.inputs import MAIN_STATION


def speed_weather_regression(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Least-squares effect of rain, wind speed and weather band on vehicle-hour speed."""
    return models.speed_weather_regression(inputs.joined(spark, data_dir, station))


def segment_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments far (over 5 MADs) from the median speed of their line and hour."""
    return models.speed_outliers(inputs.segments(spark, data_dir))


def travel_time_forecast(spark: SparkSession, data_dir: str, station: str = MAIN_STATION,
                         target_date=None) -> DataFrame:
    """Each line's hourly speed forecast for the day after the last full service day.

    History is every earlier calendar day's line-hour speeds over driving
    segments only (no GPS jumps, zero fixes, reporting gaps or clock
    glitches); the target day's weather comes from the station's hourly table.
    """
    segs = models.travel_segments(inputs.segments(spark, data_dir))
    history = models.line_hour_speeds(inputs.joined(spark, data_dir, station, segs=segs)).checkpoint(eager=True)
    if target_date is None:
        last = inputs.pings(spark, data_dir).agg(F.max("service_date").alias("d")).first()["d"]
        target_date = last
    past = history.where(F.col("date") < F.lit(target_date).cast("date"))
    return models.travel_speed_forecast(past, inputs.hourly_weather(spark, data_dir, station), target_date)


def depot_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells where several vehicles rest overnight or between shifts."""
    return models.rest_clusters(inputs.segments(spark, data_dir))
