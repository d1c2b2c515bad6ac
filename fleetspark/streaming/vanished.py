"""Alerts for vehicles that fell silent while their line keeps running.

A vehicle may never come back, so no later ping of its own can raise the alert:
the next report of another vehicle on its line does.  The stream keeps two small
tables by service day and hour, when each vehicle reported and when each line
did.  A micro-batch rebuilds the hours that it touches, then the alerts of their
days from these tables, so late pings correct or withdraw alerts.  Days that
get no more pings aren't read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.functions.timefmt import parse_ping_time, wall_date
from fleetspark.operators.quality import SILENT_GAP_SECONDS
from fleetspark.sources.keyed import KeyedTable

REPORTS = "service_date date, slot long, vehicle string, ts timestamp, lat double, lon double, line string, brigade string"
_SEEN = "struct<ts: timestamp, line: string, brigade: string>"
VEHICLE_HOURS = f"""service_date date, slot long, vehicle string, first_ts timestamp, last {_SEEN},
                    silences array<struct<seen: {_SEEN}, back_ts: timestamp>>"""
LINE_HOURS = "service_date date, slot long, line string, times array<timestamp>"
ALERTS = """service_date date, vehicle string, line string, brigade string, silent_since timestamp, alert_ts timestamp,
            back_ts timestamp"""
HOUR = ["service_date", "slot"]


def _slot(seconds):
    return F.floor(seconds / 3600).cast("long")


def timed_reports(pings: DataFrame) -> DataFrame:
    """Reports of a known vehicle whose time falls on their service day, once each."""
    timed = pings.withColumn("ts", parse_ping_time(F.col("time"))).where(
        F.col("vehicle").isNotNull() & (wall_date(F.col("ts")) == F.col("service_date")))
    return timed.select("service_date", _slot(F.unix_seconds("ts")).alias("slot"), "vehicle", "ts", "lat", "lon", "line",
                        "brigade").distinct()


def vehicle_hours(reports: DataFrame, gap_s: int) -> DataFrame:
    """Each vehicle's first and last report of an hour, and its silences within the hour.

    Of reports at one time the last in order counts, so an hour has at most 3,600.
    """
    last = (reports.groupBy(*HOUR, "vehicle", "ts").agg(F.max(F.struct("lat", "lon", "line", "brigade")).alias("last"))
            .groupBy(*HOUR, "vehicle").agg(F.array_sort(F.collect_list(F.struct("ts", "last.line", "last.brigade"))).alias("seen")))
    # Every report but the last with the time of the one after it.
    pairs = F.zip_with(F.slice("seen", F.lit(1), F.size("seen") - 1), F.slice("seen", F.lit(2), F.size("seen")),
                       lambda a, b: F.struct(a.alias("seen"), b["ts"].alias("back_ts")))
    silences = F.filter(pairs, lambda p: F.unix_seconds(p["back_ts"]) - F.unix_seconds(p["seen"]["ts"]) > gap_s)
    return last.select(*HOUR, "vehicle", F.col("seen")[0]["ts"].alias("first_ts"), F.element_at("seen", -1).alias("last"),
                       silences.alias("silences"))


def line_hours(reports: DataFrame) -> DataFrame:
    """When each line had reports, by hour."""
    return reports.where("line IS NOT NULL").groupBy(*HOUR, "line").agg(F.array_sort(F.collect_set("ts")).alias("times"))


def vanished_vehicles(vehicles: DataFrame, lines: DataFrame, gap_s: int) -> DataFrame:
    """One row per silence of more than ``gap_s`` seconds in which the vehicle's line went on reporting.

    ``alert_ts`` is the line's first report more than ``gap_s`` seconds into the
    silence; the vehicle has none then, so it is another's.
    """
    later = F.lead("first_ts").over(Window.partitionBy("service_date", "vehicle").orderBy("slot"))
    open_end = F.array(F.struct(F.col("last").alias("seen"), F.col("later").alias("back_ts")))
    silent = (vehicles.withColumn("later", later)
              .select("service_date", "vehicle", F.explode(F.concat("silences", open_end)).alias("s"))
              .select("service_date", "vehicle", "s.seen.line", "s.seen.brigade", F.col("s.seen.ts").alias("silent_since"), "s.back_ts")
              .withColumn("due", F.timestamp_seconds(F.unix_seconds("silent_since") + gap_s))
              .where(F.col("line").isNotNull() & (F.col("back_ts").isNull() | (F.col("back_ts") > F.col("due")))))
    # A line has at most 24 hours a day; only that of the due time needs a look at single reports.
    due_slot = _slot(F.unix_seconds("due"))
    report = F.when(F.col("slot") == due_slot, F.array_min(F.filter("times", lambda t: t > F.col("due")))).otherwise(F.col("times")[0])
    return (silent.join(lines, ["service_date", "line"]).where(F.col("slot") >= due_slot)
            .groupBy("service_date", "vehicle", "line", "brigade", "silent_since", "back_ts").agg(F.min(report).alias("alert_ts"))
            .where(F.col("alert_ts").isNotNull() & (F.col("back_ts").isNull() | (F.col("alert_ts") < F.col("back_ts"))))
            .select("service_date", "vehicle", "line", "brigade", "silent_since", "alert_ts", "back_ts"))


class VanishedState:
    """The tables that one stream of alerts maintains under ``root``."""

    def __init__(self, spark: SparkSession, root: str, gap_s: int = SILENT_GAP_SECONDS):
        table = lambda name, schema, *order: KeyedTable(spark, f"{root.rstrip('/')}/{name}", [], StructType.fromDDL(schema),
                                                        ["service_date"], order)
        self.reports = table("reports", REPORTS, "slot")
        self.vehicles = table("vehicles", VEHICLE_HOURS, "slot")
        self.lines = table("lines", LINE_HOURS, "slot")
        self.alerts = table("alerts", ALERTS)
        self.gap_s = gap_s

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: keep its reports, rebuild the hours it touches and the alerts of their days."""
        self.reports.upsert(timed_reports(batch), batch_id)
        kept = self.reports.all_versions().where(F.col("_version") == batch_id)
        touched: dict = {}
        for r in kept.select(*HOUR).distinct().collect():
            touched.setdefault(r["service_date"], []).append(r["slot"])
        if not touched:
            return
        hours = reduce(lambda a, b: a | b, [(F.col("service_date") == F.lit(day)) & F.col("slot").isin(slots)
                                            for day, slots in touched.items()])
        seen = self.reports.all_versions().where(hours).drop("_version").distinct()
        self.vehicles.upsert(vehicle_hours(seen, self.gap_s), batch_id)
        self.lines.upsert(line_hours(seen), batch_id)
        days = F.col("service_date").isin(list(touched))
        alerts = vanished_vehicles(self.vehicles.current_slices(HOUR).where(days), self.lines.current_slices(HOUR).where(days),
                                   self.gap_s)
        # A row without a vehicle stands for each rebuilt day, so that a day can lose its last alert.
        rebuilt = kept.select("service_date").distinct()
        self.alerts.upsert(alerts.unionByName(rebuilt, allowMissingColumns=True), batch_id)

    def current(self) -> DataFrame:
        """The alerts as all pings so far have them."""
        return self.alerts.current_slices("service_date").where("vehicle IS NOT NULL")


def start_vanished(stream: DataFrame, state: VanishedState, checkpoint: str, trigger: dict | None = None):
    """Start the stream of alerts; ``trigger`` as for ``DataStreamWriter.trigger``."""
    writer = stream.writeStream.foreachBatch(state.process_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
