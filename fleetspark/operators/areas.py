"""Passages of vehicles through an area, from pings stored by position.

Pings lie in the files in the order of a curve that fills the plane, so those of
one neighbourhood share a few row groups and a box query skips the others.  Each
ping keeps the position of the vehicle's ping before it: whether a ping enters
an area can be told from its own row, without the pings outside.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.timefmt import wall_date
from fleetspark.operators.enrich import REPORT_ORDER, SEQUENCE_GROUP, add_segment_measures, with_parsed_time
from fleetspark.operators.quality import MAX_BUS_SPEED_MPS, mark_plausible
from fleetspark.operators.sequence import with_previous, with_running_sum

# Cells of the curve are 360 / 2**CURVE_BITS degrees wide: about 150 m.
CURVE_BITS = 18


def curve_key(lat: Column, lon: Column) -> Column:
    """A position's place on the Z-order curve: the bits of its latitude and longitude in turns."""
    cells = [F.floor((F.pmod(x, F.lit(360.0))) / 360.0 * 2**CURVE_BITS) for x in (lat, lon)]
    key = F.lit(0).cast("long")
    for bit in range(CURVE_BITS):
        for place, cell in enumerate(cells):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), 2 * bit + place))
    return key


def _placed(pings: DataFrame) -> DataFrame:
    """Reports with a vehicle, a position and a time of their service day or the day before, repeats kept."""
    known = F.col("vehicle").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~(
        (F.col("lat") == 0) & (F.col("lon") == 0))
    days_late = F.date_diff("service_date", wall_date(F.col("ts")))
    # A time that parses has only one text.
    return with_parsed_time(pings).where(known & days_late.isin(0, 1)).select(*SEQUENCE_GROUP, *REPORT_ORDER)


def placed_pings(pings: DataFrame) -> DataFrame:
    """Pings with a vehicle, a position and a time of their service day or the day before; repeated reports count once."""
    return _placed(pings).distinct()


def placed_segments(pings: DataFrame) -> DataFrame:
    """Placed pings as segments; all other pings count as if they were absent.

    Repeats of a report follow each other in the order of pings, so they are
    found by the ping before them, without a shuffle of their own.
    """
    ordered = with_previous(_placed(pings), SEQUENCE_GROUP, REPORT_ORDER, REPORT_ORDER, secondary_col="lat")
    repeats = reduce(and_, [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in REPORT_ORDER])
    return add_segment_measures(ordered.where(~repeats).drop("prev_line", "prev_brigade"))


def write_by_position(segments: DataFrame, path: str, row_group_bytes: int = 16 * 1024 * 1024,
                      derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write segments in the order of the curve, in row groups that cover small areas.

    ``derive`` sets columns that follow from a row's others, which then needn't be shuffled.
    """
    place = curve_key(F.col("lat"), F.col("lon"))
    ordered = segments.repartitionByRange(place, "ts").sortWithinPartitions(place)
    (derive(ordered).write.mode("errorifexists").option("parquet.block.size", row_group_bytes)
     .option("compression", "zstd").parquet(path))


def area_passages(segments: DataFrame, lat: tuple[float, float], lon: tuple[float, float]) -> DataFrame:
    """Runs of a vehicle's consecutive pings within the bounds, both included.

    ``segments`` are placed ones; only those inside are read.  A run counts if
    it lasts; its line is that of its first ping.
    """
    inside = lambda a, b: F.col(a).between(*lat) & F.col(b).between(*lon)
    here = segments.where(inside("lat", "lon"))
    enters = ~F.coalesce(inside("prev_lat", "prev_lon"), F.lit(False))
    numbered = with_running_sum(here.withColumn("enters", enters.cast("int")), SEQUENCE_GROUP, REPORT_ORDER, "enters", "run",
                                secondary_col="lat")
    km = F.coalesce(F.sum(F.when(F.col("enters") == 0, F.col("delta_m"))), F.lit(0.0)) / 1000
    hours = (F.unix_seconds("leave_ts") - F.unix_seconds("enter_ts")) / 3600
    return (numbered.groupBy("service_date", "vehicle", "run")
            .agg(F.min(F.struct(*REPORT_ORDER)).alias("first"), F.max("ts").alias("leave_ts"), km.alias("km"))
            .select("service_date", "vehicle", "first.line", F.col("first.ts").alias("enter_ts"), "leave_ts", "km")
            .where("enter_ts < leave_ts").withColumn("kmph", F.col("km") / hours))


def vehicle_day_shapes(segments: DataFrame, vmax_mps: float = MAX_BUS_SPEED_MPS) -> DataFrame:
    """Path length and bounding box of each vehicle's service day, over the segments that a bus can have driven.

    A day without any has no length and no box.  All in one pass that combines
    before the shuffle, so a vehicle with very many pings is no hot spot.
    """
    counted = lambda column: F.when(F.col("plausible"), column)
    box = [pick(counted(ends(*[F.col(c) for c in (axis, f"prev_{axis}")]))).alias(f"{name}_{axis}")
           for axis in ("lat", "lon") for name, pick, ends in (("min", F.min, F.least), ("max", F.max, F.greatest))]
    return mark_plausible(segments, vmax_mps).groupBy("service_date", "vehicle").agg(
        F.count_if("plausible").alias("segments"),
        (F.coalesce(F.sum(counted(F.col("delta_m"))), F.lit(0.0)) / 1000).alias("path_km"), *box)
