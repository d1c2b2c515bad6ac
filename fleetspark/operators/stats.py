"""Daily travel statistics per vehicle and line, overall and by weather.

The travel measures of a group of segments are

    total_km = sum(delta_m) / 1000, total_h = sum(delta_s) / 3600,
    avg_kmph = total_km / total_h   (null when total_h is 0 or null)

Sums skip nulls and are null when every input is null.  All groupings carry
``service_date`` so one run can cover many days.  Every aggregate here is a
sum, count or mean, so Spark combines partial results before the shuffle and
a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.timefmt import wall_hour

VEHICLE_KEY = ["service_date", "line", "vehicle", "brigade"]


def travel_measures(delta_m: str = "delta_m", delta_s: str = "delta_s") -> list[Column]:
    km = F.sum(delta_m) / 1000.0
    h = F.sum(delta_s) / 3600.0
    return [km.alias("total_km"), h.alias("total_h"), F.try_divide(km, h).alias("avg_kmph")]


def nonzero_mean(c: Column) -> Column:
    """Mean over values that are neither null nor zero."""
    return F.avg(F.when(c != 0, c))


def vehicle_stats(segments: DataFrame) -> DataFrame:
    """Travel measures per service day, line, vehicle and brigade."""
    return segments.groupBy(*VEHICLE_KEY).agg(*travel_measures())


def line_stats(vehicle: DataFrame) -> DataFrame:
    """Per line and day: summed distance and time, mean of non-zero vehicle speeds.

    The line speed is a plain mean of vehicle speeds, not total km / total h.
    """
    return vehicle.groupBy("service_date", "line").agg(
        F.sum("total_km").alias("line_total_km"),
        F.sum("total_h").alias("line_total_h"),
        nonzero_mean(F.col("avg_kmph")).alias("line_avg_kmph"),
    )


def vehicle_condition_stats(joined: DataFrame) -> DataFrame:
    """Travel measures per vehicle-day and weather condition code."""
    return joined.groupBy(*VEHICLE_KEY, "coco").agg(*travel_measures())


def vehicle_rain_stats(joined: DataFrame) -> DataFrame:
    """Travel measures per vehicle-day, rainy (1) and dry (0) hours apart."""
    return joined.groupBy(*VEHICLE_KEY, "rain").agg(*travel_measures())


def vehicle_wind_stats(joined: DataFrame) -> DataFrame:
    """Travel measures per vehicle-day and wind band."""
    return joined.groupBy(*VEHICLE_KEY, "wind").agg(*travel_measures())


def vehicle_weather_totals(joined: DataFrame) -> DataFrame:
    """delta_m and delta_s summed per vehicle-day, condition code, rain flag and wind band.

    ``joined`` keeps segments without weather (has_weather false), so both the
    overall statistics and those by weather can be rolled up from these few rows.
    """
    return joined.groupBy(*VEHICLE_KEY, "has_weather", "coco", "rain", "wind").agg(
        F.sum("delta_m").alias("delta_m"), F.sum("delta_s").alias("delta_s"))


def line_rain_stats(vehicle_rain: DataFrame) -> DataFrame:
    """Per line, day and rain flag: total and mean distance, mean time, mean non-zero speed."""
    return vehicle_rain.groupBy("service_date", "line", "rain").agg(
        F.sum("total_km").alias("line_total_km"),
        F.avg("total_km").alias("line_avg_km"),
        F.avg("total_h").alias("line_avg_h"),
        nonzero_mean(F.col("avg_kmph")).alias("line_avg_kmph"),
    )


def line_day_ranking(lines: DataFrame) -> DataFrame:
    """Lines ranked within each day by total distance; ties share a rank.

    ``rank()`` over a window per day: the window holds one row per line, a
    number bounded by the network, not by the data size.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("service_date").orderBy(F.col("line_total_km").desc())
    return (lines.where(F.col("line").isNotNull() & F.col("line_total_km").isNotNull())
            .select("service_date", "line", "line_total_km", F.rank().over(w).cast("int").alias("rank")))


def line_rain_speed_delta(line_rain: DataFrame) -> DataFrame:
    """Per line and day with both rainy and dry rows: wet minus dry mean speed."""
    pivoted = line_rain.groupBy("service_date", "line").agg(
        F.max(F.when(F.col("rain") == 0, F.lit(1))).alias("_has_dry"),
        F.max(F.when(F.col("rain") == 1, F.lit(1))).alias("_has_wet"),
        F.max(F.when(F.col("rain") == 0, F.col("line_avg_kmph"))).alias("dry_kmph"),
        F.max(F.when(F.col("rain") == 1, F.col("line_avg_kmph"))).alias("wet_kmph"),
    )
    return (pivoted.where(F.col("_has_dry").isNotNull() & F.col("_has_wet").isNotNull())
            .select("service_date", "line", "dry_kmph", "wet_kmph",
                    (F.col("wet_kmph") - F.col("dry_kmph")).alias("delta_kmph")))


def hourly_line_speed(segments: DataFrame) -> DataFrame:
    """Speed profile per line and hour of day over the whole period."""
    usable = segments.where(F.col("ts").isNotNull() & F.col("delta_s").isNotNull()
                            & F.col("delta_m").isNotNull())
    km = F.sum("delta_m") / 1000.0
    h = F.sum("delta_s") / 3600.0
    return (usable.groupBy("line", wall_hour(F.col("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("segments"), km.alias("km"), h.alias("h"),
                 F.try_divide(km, h).alias("kmph")))


def processed_row_count(segments: DataFrame) -> DataFrame:
    """Rows per service day, repeats and bad rows included."""
    return segments.groupBy("service_date").agg(F.count(F.lit(1)).alias("rows"))


def daily_fleet_summary(segments: DataFrame) -> DataFrame:
    """Per day: distinct vehicles and lines, reports, repeated reports, distance, hours.

    Repeats are counted by grouping identical reports first, so the copies of
    one report are combined map-side before any shuffle.
    """
    report = ["service_date", "vehicle", "time", "lat", "lon", "line", "brigade"]
    per_report = segments.groupBy(*report).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum("delta_m").alias("_m"), F.sum("delta_s").alias("_s"))
    return per_report.groupBy("service_date").agg(
        F.count_distinct("vehicle").alias("vehicles"),
        F.count_distinct("line").alias("lines"),
        F.sum("_copies").alias("pings"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeats"),
        (F.sum("_m") / 1000.0).alias("total_km"),
        (F.sum("_s") / 3600.0).alias("total_h"),
    )
