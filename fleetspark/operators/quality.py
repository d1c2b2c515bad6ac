"""Data-quality operators on raw pings and segments.

Validation, repeated-report removal, implausible segments, reporting gaps,
runs on one line, late cross-day pings and hours without weather.  Each is a
filter, a map-side-combined aggregate or a skew-safe sequence operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetspark.functions.timefmt import parse_ping_time, wall_date, wall_hour
from fleetspark.operators.enrich import SEQUENCE_GROUP, SEQUENCE_ORDER
from fleetspark.operators.sequence import with_runs

REPORT_KEY = ["service_date", "vehicle", "time", "lat", "lon", "line", "brigade"]

# Why a ping is quarantined.
REASONS = ["bad_time", "no_vehicle", "no_position"]

# Default limits: a city bus does not exceed 33.3 m/s (120 km/h); a vehicle
# silent for more than 15 minutes has a reporting gap.
MAX_BUS_SPEED_MPS = 33.3
SILENT_GAP_SECONDS = 900
# Local wall clock runs two hours ahead of UTC in summer time.
DEFAULT_OFFSET_SECONDS = 2 * 3600


def ping_reason(pings: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check, or null for a usable ping.

    bad_time, then no_vehicle (null or blank), then no_position (a null
    coordinate).  Zero coordinates and repeats are valid here.
    """
    reason = (F.when(parse_ping_time(F.col("time")).isNull(), F.lit("bad_time"))
              .when(F.col("vehicle").isNull() | (F.trim(F.col("vehicle")) == ""), F.lit("no_vehicle"))
              .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_position")))
    return pings.withColumn("reason", reason)


def write_validated(pings: DataFrame, root: str) -> dict[str | None, int]:
    """Write usable pings to ``root/outcome=valid`` and the rest, with their reason, to ``root/outcome=quarantine``.

    One pass writes both and counts the rows on the way; returns the row
    count per reason (None for usable rows).
    """
    counted = Observation()
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    (ping_reason(pings).withColumn("outcome", outcome)
     .observe(counted, *[F.count_if(F.col("reason").eqNullSafe(F.lit(r))).alias(r or "valid") for r in (None, *REASONS)])
     .write.mode("errorifexists").partitionBy("outcome").parquet(root))
    return {r: counted.get[r or "valid"] for r in (None, *REASONS)}


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One row per report: equal service_date, vehicle, time, position, line and brigade.

    Nulls count as equal.  The first delivery wins: earliest polled_at, then
    smallest batch_id.  Copies combine map-side, so a report delivered a
    great many times costs one row per partition before the shuffle.
    """
    return (pings.groupBy(*REPORT_KEY)
            .agg(F.min(F.struct("polled_at", "batch_id")).alias("_first"))
            .select(*REPORT_KEY, "_first.polled_at", "_first.batch_id"))


def flag_implausible(segments: DataFrame, vmax_mps: float = MAX_BUS_SPEED_MPS) -> DataFrame:
    """Add ``flag``: zero_fix for a (0, 0) position at either end, too_fast above vmax."""
    zero = lambda a, b: (F.col(a) == 0) & (F.col(b) == 0)
    flag = (F.when(zero("lat", "lon") | zero("prev_lat", "prev_lon"), F.lit("zero_fix"))
            .when(F.col("speed_mps") > vmax_mps, F.lit("too_fast")))
    return segments.withColumn("flag", flag)


def mark_plausible(segments: DataFrame, vmax_mps: float = MAX_BUS_SPEED_MPS) -> DataFrame:
    """Add ``plausible``: whether a bus can have driven it, with both ends known, one second to a day long, and no flag."""
    ends = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("prev_lat").isNotNull() & F.col("prev_lon").isNotNull()
    possible = ends & F.col("delta_s").between(1, 86400) & F.col("flag").isNull()
    return flag_implausible(segments, vmax_mps).withColumn("plausible", F.coalesce(possible, F.lit(False))).drop("flag")


def plausible_segments(segments: DataFrame, vmax_mps: float = MAX_BUS_SPEED_MPS) -> DataFrame:
    """Segments that a bus can have driven."""
    return mark_plausible(segments, vmax_mps).where("plausible").drop("plausible")


def silent_gaps(segments: DataFrame, gap_s: int = SILENT_GAP_SECONDS) -> DataFrame:
    """Segments longer than ``gap_s`` seconds, as gaps of the later ping's line and brigade."""
    return segments.where(F.col("delta_s") > gap_s).select(
        "service_date", "vehicle", "line", "brigade",
        F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), F.col("delta_s").alias("gap_s"))


def line_runs(segments: DataFrame) -> DataFrame:
    """Runs of consecutive pings of a vehicle-day on the same line and brigade.

    Over rows with a time, in segment order.  A run starts on the first timed
    row and wherever line or brigade differ (null-safe) from the previous
    timed row; run numbers are a skew-safe running count of starts.  km sums
    delta_m of a run's rows after its first.
    """
    timed = (segments.where(F.col("ts").isNotNull())
             .select("service_date", "vehicle", "line", "brigade", "ts", "lat", "lon", "polled_at", "batch_id",
                     # Of identical pings, the one that holds the way from the ping before comes first.
                     (-F.col("delta_m")).alias("_back_m")))
    changed = (F.col("_run_prev_ts").isNull()
               | ~F.col("line").eqNullSafe(F.col("_run_prev_line"))
               | ~F.col("brigade").eqNullSafe(F.col("_run_prev_brigade")))
    numbered = with_runs(timed, SEQUENCE_GROUP, [*SEQUENCE_ORDER, "_back_m"], ["ts", "line", "brigade"], changed, "run_no",
                         prefix="_run_prev_", secondary_col="lat")
    return (numbered.groupBy("service_date", "vehicle", "run_no")
            .agg(F.max("line").alias("line"), F.max("brigade").alias("brigade"),
                 F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("pings"),
                 (F.coalesce(F.sum(F.when(F.col("starts") == 0, -F.col("_back_m"))), F.lit(0.0)) / 1000.0)
                 .alias("km"))
            .select("service_date", "vehicle", F.col("run_no").cast("int").alias("run_no"), "line", "brigade",
                    "start_ts", "end_ts", "pings", "km"))


def cross_day_pings(pings: DataFrame, offset_seconds: int = DEFAULT_OFFSET_SECONDS) -> DataFrame:
    """Pings whose own date differs from their service day, with the largest delay.

    The delay is polled_at minus the ping time read as wall clock at the
    given UTC offset.
    """
    ts = parse_ping_time(F.col("time"))
    timed = pings.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    timed = timed.withColumn("ping_date", wall_date(F.col("_ts"))).where(F.col("ping_date") != F.col("service_date"))
    delay = F.unix_seconds(F.col("polled_at")) - (F.unix_seconds(F.col("_ts")) - offset_seconds)
    return timed.groupBy("service_date", "ping_date").agg(
        F.count(F.lit(1)).alias("pings"), F.max(delay).alias("max_delay_s"))


def missing_weather_hours(pings: DataFrame, obs: DataFrame, station: str) -> DataFrame:
    """Clock hours with pings but no observation of ``station`` in any export.

    Ping counts per hour are combined map-side; the observed hours of one
    station are at most 24 a day and are broadcast for the anti join.
    """
    from fleetspark.operators.weather_join import bounded_broadcast
    from fleetspark.sources.weather import MAX_BROADCAST_HOURS
    ts = parse_ping_time(F.col("time"))
    hours = (pings.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
             .groupBy(wall_date(F.col("_ts")).alias("date"), wall_hour(F.col("_ts")).alias("hour"))
             .agg(F.count(F.lit(1)).alias("pings")))
    observed = (obs.where(F.col("station") == station)
                .select(wall_date(F.col("obs_ts")).alias("date"), wall_hour(F.col("obs_ts")).alias("hour"))
                .distinct())
    return hours.join(bounded_broadcast(observed, MAX_BROADCAST_HOURS), ["date", "hour"], "left_anti")
