"""Buses of one line that travel together instead of keeping their distance.

A vehicle-minute is the last position of a moving vehicle in a clock minute.
Two vehicles of a line are close in a minute if they are less than a radius
apart; close vehicles are found through a grid, so a position meets only those
of its own and neighbouring cells.  A vehicle-minute is bunched if one and the
same other vehicle has been close for some minutes on end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.geo import EARTH_RADIUS_M, equirectangular_m
from fleetspark.operators.quality import MAX_BUS_SPEED_MPS

LINE_MINUTE = ["service_date", "line", "minute"]
# Slower buses stand, at a stop or a terminal.
LEAST_SPEED_MPS = 1.0
# Beyond this latitude all longitudes share a cell.
_POLE = 89.9
_ANYWHERE = 1e9


def vehicle_minutes(segments: DataFrame) -> DataFrame:
    """One row per service day, line, vehicle and minute with moving pings: the last one's position."""
    moving = segments.where(F.col("line").isNotNull() & F.col("vehicle").isNotNull()
                            & F.col("speed_mps").between(LEAST_SPEED_MPS, MAX_BUS_SPEED_MPS))
    minute = F.floor(F.unix_seconds("ts") / 60).alias("minute")
    return (moving.groupBy("service_date", "line", "vehicle", minute)
            .agg(F.max(F.struct("ts", "lat", "lon")).alias("last"))
            .select("service_date", "line", "vehicle", "minute", "last.lat", "last.lon"))


def _reach(row: Column, height: float) -> Column:
    """Degrees of longitude that a radius spans at most in a grid row and its neighbours."""
    edge = F.greatest(F.abs(row - 1), F.abs(row + 2)) * height
    return F.when(edge < _POLE, height / F.cos(F.radians(edge))).otherwise(_ANYWHERE)


def close_pairs(minutes: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of vehicles (one < two) of a line that are less than ``radius_m`` apart in a minute.

    Grid rows are a radius high and their cells a radius wide, so a partner is
    in one of about nine cells, wherever the border between the two runs.
    """
    height = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9)
    row = F.floor(F.col("lat") / height)
    placed = minutes.withColumn("row", row).withColumn("cell", F.floor(F.col("lon") / _reach(F.col("row"), height)))
    reach = _reach(F.floor(F.col("lat") / height), height)
    width = _reach(F.col("row"), height)
    looking = (minutes.withColumn("row", F.explode(F.sequence(row - 1, row + 1)))
               .withColumn("cell", F.explode(F.sequence(F.floor((F.col("lon") - reach) / width),
                                                        F.floor((F.col("lon") + reach) / width)))))
    one = looking.select(*LINE_MINUTE, "row", "cell", F.col("vehicle").alias("one"),
                         F.col("lat").alias("lat_one"), F.col("lon").alias("lon_one"))
    two = placed.withColumnRenamed("vehicle", "two")
    apart = equirectangular_m(F.col("lat_one"), F.col("lat"), F.col("lon_one"), F.col("lon"))
    return (one.join(two, [*LINE_MINUTE, "row", "cell"])
            .where((F.col("one") < F.col("two")) & (apart < radius_m)).select(*LINE_MINUTE, "one", "two"))


def line_bunching(segments: DataFrame, radius_m: float = 300.0, minutes_on_end: int = 3) -> DataFrame:
    """Per service day and line: minutes that vehicles drove, and how many of them bunched.

    A vehicle-minute is bunched if the same other vehicle is close in it and in
    each of the ``minutes_on_end`` - 1 minutes before.
    """
    minutes = vehicle_minutes(segments).checkpoint()  # read by both sides of the join and the totals
    pair = Window.partitionBy("service_date", "line", "one", "two").orderBy("minute")
    # A pair is close at most once a minute, so its rows can tell how long it has been.
    since = F.lag("minute", minutes_on_end - 1).over(pair)
    bunched = (close_pairs(minutes, radius_m).withColumn("since", since)
               .where(F.col("since") == F.col("minute") - (minutes_on_end - 1))
               .select(*LINE_MINUTE, F.explode(F.array("one", "two")).alias("vehicle")).distinct()
               .groupBy("service_date", "line").agg(F.count(F.lit(1)).alias("bunched_minutes")))
    totals = minutes.groupBy("service_date", "line").agg(F.count(F.lit(1)).alias("vehicle_minutes"))
    count = F.coalesce("bunched_minutes", F.lit(0))
    return totals.join(bunched, ["service_date", "line"], "left").select(
        "service_date", "line", "vehicle_minutes", count.alias("bunched_minutes"),
        (count / F.col("vehicle_minutes")).alias("bunched_share"))
