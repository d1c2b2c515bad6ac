"""Segments meet the hourly weather of the hour their later ping falls in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.timefmt import wall_date, wall_hour
from fleetspark.functions.weather import rain_flag, wind_band
from fleetspark.sources.weather import MAX_BROADCAST_HOURS

JOINED_COLUMNS = ["service_date", "line", "vehicle", "brigade", "ts", "delta_s", "delta_m",
                  "prcp", "coco", "wind_speed", "rain", "wind"]


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast only after checking its row count.

    Beyond the bound the frame is returned as is and Spark plans a shuffle
    join instead.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def join_hourly_weather(segments: DataFrame, hourly: DataFrame, extra: tuple[str, ...] = (),
                        how: str = "inner") -> DataFrame:
    """Join on the date and hour of each segment's ``ts``.

    ``hourly`` has one row per (date, hour), so each segment matches at most
    once; segments with a null time or a missing hour drop out.  With ``how``
    "left" they stay, and a column has_weather tells them apart.  The weather
    side holds at most 24 rows per calendar day and is broadcast after a size
    check, so the large side is never shuffled for the join.
    """
    weather = hourly.select(
        F.col("date").alias("_w_date"), F.col("hour").alias("_w_hour"),
        "prcp", "coco", "wind_speed",
        rain_flag(F.col("prcp")).alias("rain"), wind_band(F.col("wind_speed")).alias("wind"))
    timed = segments if how == "left" else segments.where(F.col("ts").isNotNull())
    keyed = timed.withColumns({"_s_date": wall_date(F.col("ts")), "_s_hour": wall_hour(F.col("ts"))})
    joined = keyed.join(bounded_broadcast(weather, MAX_BROADCAST_HOURS),
                        (F.col("_s_date") == F.col("_w_date")) & (F.col("_s_hour") == F.col("_w_hour")), how)
    matched = [F.col("_w_date").isNotNull().alias("has_weather")] if how == "left" else []
    return joined.select(*JOINED_COLUMNS, *extra, *matched)


def join_latest_weather(segments: DataFrame, observations: DataFrame, max_age_s: int = 3 * 3600) -> DataFrame:
    """Every segment with the latest observation at or before its ``ts``, if not older than ``max_age_s``.

    ``observations`` has obs_ts and weather columns; of several with one
    obs_ts, the greatest row counts.  The result has their columns as one
    struct, ``weather``; segments without a time or such an observation drop
    out.  Each observation is listed under the clock hours in which it can
    still be the latest, so the join is by hour, and a segment picks from the
    few of its own.
    """
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    columns = ["obs_ts", *[c for c in observations.columns if c != "obs_ts"]]
    last = hour(F.timestamp_seconds(F.unix_seconds("obs_ts") + max_age_s))
    listed = (observations.where(F.col("obs_ts").isNotNull())
              .select(F.struct(*columns).alias("seen"), F.explode(F.sequence(hour("obs_ts"), last)).alias("_hour"))
              .groupBy("_hour").agg(F.array_sort(F.collect_set("seen")).alias("_seen")))
    known = F.filter("_seen", lambda o: (o["obs_ts"] <= F.col("ts"))
                     & (F.unix_seconds("ts") - F.unix_seconds(o["obs_ts"]) <= max_age_s))
    return (segments.where(F.col("ts").isNotNull()).withColumn("_hour", hour("ts"))
            .join(bounded_broadcast(listed, MAX_BROADCAST_HOURS), "_hour")
            .withColumn("weather", F.try_element_at(known, F.lit(-1))).where(F.col("weather").isNotNull())
            .drop("_hour", "_seen"))
