"""Duties of lines: who served a line's brigade from when to when, across midnight.

A duty ends where no vehicle of its line and brigade reports for longer than a
given gap.  Times are cut into slots as wide as that gap: within a slot no gap
can end a duty, so duties follow from the first and last report of each slot,
and no task has to hold all reports of a line or vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.geo import equirectangular_m
from fleetspark.functions.timefmt import elapsed_seconds, parse_ping_time, wall_date
from fleetspark.operators.quality import MAX_BUS_SPEED_MPS, ping_reason
from fleetspark.operators.sequence import with_previous
from fleetspark.operators.weather_join import bounded_broadcast
from fleetspark.session import stored

DUTY = ["line", "brigade"]
# Slots that are sent to every task; more are joined by shuffling.
MAX_BROADCAST_SLOTS = 1_000_000
SMALL, CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def duty_line(line: Column) -> Column:
    """A line label without outer spaces and in capitals; null if nothing is left."""
    return F.nullif(F.translate(F.trim(line), SMALL, CAPITAL), F.lit(""))


def duty_brigade(brigade: Column) -> Column:
    """A brigade without outer spaces and leading zeros, of which the last character stays; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.trim(brigade), r"(?s)^0+(.)", "$1"), F.lit(""))


def duty_pings(pings: DataFrame) -> DataFrame:
    """Usable, placed pings of a line and brigade from their service day or the day before, each once."""
    days_late = F.date_diff("service_date", wall_date(F.col("ts")))
    return (ping_reason(pings).where(F.col("reason").isNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
            .select(duty_line(F.col("line")).alias("line"), duty_brigade(F.col("brigade")).alias("brigade"), "vehicle",
                    parse_ping_time(F.col("time")).alias("ts"), "lat", "lon", "service_date")
            .where(F.col("line").isNotNull() & F.col("brigade").isNotNull() & days_late.isin(0, 1))
            .drop("service_date").distinct())


def duty_slots(pings: DataFrame, gap_s: int) -> DataFrame:
    """Each slot in which a line's brigade reports, with the start_ts of its duty.

    ``first`` and ``last`` are the slot's outer reports (ts, vehicle), and gap is
    the longest one in the slot or before it, but within the duty.
    """
    # Of vehicles that report at once, the smallest text speaks for all.
    moments = pings.groupBy(*DUTY, "slot", "ts").agg(F.min("vehicle").alias("vehicle"))
    before = F.lag("ts").over(Window.partitionBy(*DUTY, "slot").orderBy("ts"))
    report = F.struct("ts", "vehicle")
    slots = moments.withColumn("gap", elapsed_seconds(F.col("ts"), before)).groupBy(*DUTY, "slot").agg(
        F.min(report).alias("first"), F.max(report).alias("last"), F.max("gap").alias("gap"))
    in_order = Window.partitionBy(*DUTY).orderBy("slot")
    slots = slots.withColumn("pause", elapsed_seconds(F.col("first.ts"), F.lag("last.ts").over(in_order)))
    goes_on = F.coalesce(F.col("pause") <= gap_s, F.lit(False))
    return slots.select(*DUTY, "slot", "first", "last", F.greatest("gap", F.when(goes_on, F.col("pause"))).alias("gap"),
                        F.last(F.when(~goes_on, F.col("first.ts")), ignorenulls=True).over(in_order).alias("start_ts"))


def duty_log(pings: DataFrame, gap_s: int = 10800, vmax_mps: float = MAX_BUS_SPEED_MPS) -> DataFrame:
    """One row per duty: its span, vehicles, longest silence and the distance that its vehicles drove.

    Distances lie between consecutive pings of one vehicle in the duty; those
    in no time or beyond ``vmax_mps`` are left out.
    """
    placed = stored(duty_pings(pings).withColumn("slot", F.floor(F.unix_seconds("ts") / gap_s)), "duty-pings")
    slots = duty_slots(placed, gap_s).checkpoint()
    # Every slot has a start.  The last join would ask for that in only one of two reads, which then need a shuffle each.
    starts = bounded_broadcast(slots.select(*DUTY, "slot", "start_ts").where("start_ts IS NOT NULL"), MAX_BROADCAST_SLOTS)
    legs = with_previous(placed.join(starts, [*DUTY, "slot"]),
                         [*DUTY, "start_ts", "vehicle"], ["ts", "lat", "lon"], ["ts", "lat", "lon"], bucket_seconds=3600)
    metres = equirectangular_m(F.col("prev_lat"), F.col("lat"), F.col("prev_lon"), F.col("lon"))
    seconds = elapsed_seconds(F.col("ts"), F.col("prev_ts"))
    driven = F.when((seconds > 0) & (metres / F.nullif(seconds, F.lit(0)) <= vmax_mps), metres)
    served = (legs.groupBy(*DUTY, "start_ts", "vehicle").agg(F.sum(driven).alias("m"))
              .groupBy(*DUTY, "start_ts").agg(F.count("*").alias("vehicles"), (F.coalesce(F.sum("m"), F.lit(0.0)) / 1000).alias("km")))
    spans = slots.groupBy(*DUTY, "start_ts").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_s"))
    return spans.join(served, [*DUTY, "start_ts"]).select(
        *DUTY, "start_ts", F.col("last.ts").alias("end_ts"), "vehicles", F.col("first.vehicle").alias("first_vehicle"),
        F.col("last.vehicle").alias("last_vehicle"), "longest_gap_s", "km")
