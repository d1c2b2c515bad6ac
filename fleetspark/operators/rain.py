"""Where and for how long rain slows buses down.

Both jobs read plausible segments once, meet them with a small broadcast table of
hours, and combine them map-side, so only sums per cell or line and hour are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.timefmt import wall_hour
from fleetspark.operators.quality import plausible_segments
from fleetspark.operators.weather_join import bounded_broadcast, join_hourly_weather
from fleetspark.sources.weather import MAX_BROADCAST_HOURS

# Map cells per degree: about 550 m from south to north.
CELLS_PER_DEGREE = 200
# Hours after the last rain from which streets count as dry.
DRY_HOURS = 7
MAX_WEATHER_AGE_HOURS = 3
# A longer segment tells more about a break than about traffic.
MAX_SEGMENT_SECONDS = 900


def _kmph(metres: Column, seconds: Column) -> Column:
    return 3.6 * metres / seconds


def rain_slow_spots(segments: DataFrame, hourly: DataFrame) -> DataFrame:
    """Speed in rainy and in dry hours per map cell that has segments of both.

    A segment belongs to the cell of its later end.  wet_ratio is null where
    nothing moved in dry hours.
    """
    joined = join_hourly_weather(plausible_segments(segments), hourly, extra=("lat", "lon"))
    cell = lambda c: F.floor(F.col(c) * CELLS_PER_DEGREE).cast("int").alias(f"cell_{c}")
    of = lambda rain, value: F.sum(F.when(F.col("rain") == rain, value))
    sums = joined.groupBy(cell("lat"), cell("lon")).agg(
        F.count_if(F.col("rain") == 1).alias("wet_segments"), F.count_if(F.col("rain") == 0).alias("dry_segments"),
        _kmph(of(1, F.col("delta_m")), of(1, F.col("delta_s"))).alias("wet_kmph"),
        _kmph(of(0, F.col("delta_m")), of(0, F.col("delta_s"))).alias("dry_kmph"))
    return sums.where("wet_segments > 0 AND dry_segments > 0").withColumn(
        "wet_ratio", F.try_divide("wet_kmph", "dry_kmph"))


def hours_since_rain(hourly: DataFrame, max_age_h: int = MAX_WEATHER_AGE_HOURS) -> DataFrame:
    """clock_hour (hours since 1970) and hours_since_rain, as told by the latest hour observed by then.

    It is 0 if that hour is rainy itself, and ``DRY_HOURS`` if the last rain is
    that long ago or unknown.  A clock hour without an observation in the last
    ``max_age_h`` hours has no row.
    """
    number = F.unix_date("date").cast("long") * 24 + F.col("hour")
    observed = hourly.select(number.alias("seen"), "prcp")
    after_rain = (observed.where("prcp > 0")
                  .select(F.col("seen").alias("rain"), F.explode(F.sequence("seen", F.col("seen") + DRY_HOURS - 1)).alias("seen"))
                  .groupBy("seen").agg(F.max("rain").alias("rain")))
    since = observed.join(after_rain, "seen", "left").select(
        "seen", F.coalesce(F.col("seen") - F.col("rain"), F.lit(DRY_HOURS)).cast("int").alias("since"))
    return (since.select(F.explode(F.sequence("seen", F.col("seen") + max_age_h)).alias("clock_hour"), F.struct("seen", "since").alias("latest"))
            .groupBy("clock_hour").agg(F.max("latest")["since"].alias("hours_since_rain")))


def rain_aftermath(segments: DataFrame, hourly: DataFrame) -> DataFrame:
    """Speed by hours since the last rain, also relative to dry streets on the same line at the same hour of day.

    speed_index is the distance driven over the distance that the dry speed of
    each segment's line and hour would have given; lines and hours without dry
    segments don't count in it.
    """
    driven = plausible_segments(segments).where(F.col("line").isNotNull() & (F.col("delta_s") <= MAX_SEGMENT_SECONDS))
    sums = (driven.withColumn("clock_hour", F.floor(F.unix_seconds("ts") / 3600))
            .join(bounded_broadcast(hours_since_rain(hourly), MAX_BROADCAST_HOURS), "clock_hour")
            .groupBy("hours_since_rain", "line", wall_hour(F.col("ts")).alias("hour"))
            .agg(F.count("*").alias("segments"), F.sum("delta_m").alias("m"), F.sum("delta_s").alias("s")))
    # At most eight rows share a line and hour of day.
    same = Window.partitionBy("line", "hour")
    dry = lambda c: F.sum(F.when(F.col("hours_since_rain") == DRY_HOURS, F.col(c))).over(same)
    return (sums.withColumn("usual", dry("m") / dry("s")).groupBy("hours_since_rain")
            .agg(F.sum("segments").alias("segments"), _kmph(F.sum("m"), F.sum("s")).alias("kmph"),
                 F.try_divide(F.sum(F.when(F.col("usual").isNotNull(), F.col("m"))), F.sum(F.col("s") * F.col("usual"))).alias("speed_index")))
