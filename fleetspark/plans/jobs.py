"""End-to-end jobs: enrich a day, backfill, resume, analyse and publish, scheduled runs.

Each job takes the data folder plus optional output roots; without them it
writes under a new folder in the checkpoint root, so a run never touches
output it did not create.
"""

from __future__ import annotations

import datetime as dt
import logging
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import audit
from fleetspark.operators import cells as cellops
from fleetspark.operators import stats
from fleetspark.operators.enrich import enrich_segments
from fleetspark.plans import analysis, inputs
from fleetspark.plans.inputs import MAIN_STATION
from fleetspark.session import scratch_path
from fleetspark.sources import pings as ping_source
from fleetspark.sources.marks import new_attempt_id
from fleetspark.sources.segments import DayWrite, SegmentStore
from fleetspark.sources.store import CellStore, current_view
from fleetspark.sources.weather import scan_weather_csv, write_weather_csv

DEFAULT_ZONE = "Europe/Warsaw"
SOURCE_PREFIX = "segments/service_date="

log = logging.getLogger(__name__)


def default_analysis_time(day: dt.date) -> dt.datetime:
    """An analysis time for statistics that are not published: the start of the next day, UTC."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def source_label(day: dt.date) -> str:
    """The lineage text naming a day's segments."""
    return SOURCE_PREFIX + day.isoformat()


# --- enrichment -------------------------------------------------------------------------

def enrich_day_write(spark: SparkSession, data_dir: str, day: dt.date, store: SegmentStore,
                     avro_dir: str | None = None) -> DayWrite:
    """Enrich one service day from both ping schemas and write it once.

    The day's rows are read from both file schemas with the day filter in
    the scans, the union longitude repaired, and the rows counted while they
    are written.  A day already complete gets a timestamped backup instead.
    With ``avro_dir`` the day's reports are the Avro poll files of that folder.
    """
    if avro_dir:
        day_pings = ping_source.read_avro_day(spark, avro_dir, day)
    else:
        day_pings = ping_source.scan_ping_day(spark, ping_source.table_paths(data_dir), day)
    written = store.write_day(enrich_segments(day_pings), day)
    log.info("enriched %s: %d rows to %s%s", day, written.rows, written.path,
             " (day already complete, written as a backup)" if written.backup else "")
    return written


def enrich_day(spark: SparkSession, data_dir: str, day=None, store_root: str | None = None) -> DataFrame:
    """Segments of one service day, written to the segment store and read back."""
    day = inputs.resolve_day(spark, data_dir, day)
    store = SegmentStore(spark, store_root or scratch_path(spark, "segments"))
    enrich_day_write(spark, data_dir, day, store)
    return store.scan_day(day)


def enrich_feed_files(spark: SparkSession, directory: str, day: dt.date, store_root: str | None = None) -> DataFrame:
    """Segments of one service day from its directory of Avro poll files, as the feed delivers them.

    They are written to the segment store like any other day's and read back,
    without batch_id and polled_at, which the files don't have.  A file without
    one of the feed's columns stops the run before the day counts as written.
    """
    store = SegmentStore(spark, store_root or scratch_path(spark, "segments"))
    enrich_day_write(spark, "", day, store, avro_dir=directory)
    return store.scan_day(day).drop("batch_id", "polled_at")


def enrich_backfill_write(spark: SparkSession, data_dir: str, store: SegmentStore) -> list[DayWrite]:
    """Every service day in one distributed write, partitioned by day; days already complete are kept."""
    writes = store.write_partitioned(inputs.segments(spark, data_dir), skip_complete=True)
    for w in writes:
        log.info("enriched %s: %d rows to %s", w.service_date, w.rows, w.path)
    return writes


def enrich_backfill(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Segments of every service day, stored partitioned by day and read back."""
    store = SegmentStore(spark, store_root or scratch_path(spark, "segments"))
    enrich_backfill_write(spark, data_dir, store)
    return store.scan_all()


def processed_counts(writes: list[DayWrite]) -> list[tuple[dt.date, int]]:
    return sorted((w.service_date, w.rows) for w in writes)


def resume_enrichment(spark: SparkSession, data_dir: str, store: SegmentStore) -> list[DayWrite]:
    """Restart a stopped multi-day enrichment: only days without a completion record are written.

    A day whose earlier write stopped midway has no record, so it is written
    again in full as a new attempt and the stopped attempt stays invisible.
    Run twice, the second run writes nothing.
    """
    pings = inputs.pings(spark, data_dir)
    present = {r["service_date"] for r in pings.select("service_date").distinct().collect()}
    missing = present - store.complete_days()
    if not missing:
        return []
    todo = pings.where(F.col("service_date").isin(sorted(missing)))
    # Only missing days are left; another filter would part the two readers of the shuffled pings.
    return store.write_partitioned(enrich_segments(todo), skip_complete=False)


# --- analysis ---------------------------------------------------------------------------

def yearly_weather(spark: SparkSession, data_dir: str, station: str, day: dt.date, export_root: str) -> DataFrame:
    """The station's hourly weather for the day's year, exported as CSV and read back by year."""
    path = f"{export_root}/station={station}/year={day.year}/run={new_attempt_id()}"
    write_weather_csv(inputs.hourly_weather(spark, data_dir, station, year=day.year), path)
    return scan_weather_csv(spark, path, day)


class DayRun:
    """Folders of one analysis run: segment store, weather export and the keyed store."""

    def __init__(self, spark: SparkSession, data_dir: str, work: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.work = work or scratch_path(spark, "day-run")
        self.segments = SegmentStore(spark, f"{self.work}/segments", f"{self.work}/segments-backup")
        self.cells = CellStore(spark, f"{self.work}/cells", base=inputs.stat_cells(spark, data_dir))
        self.weather_root = f"{self.work}/weather"

    def ensure_segments(self, day: dt.date) -> None:
        """Enrich the day unless its segments already exist."""
        if day not in self.segments.complete_days():
            enrich_day_write(self.spark, self.data_dir, day, self.segments)

    def analyse(self, day: dt.date, station: str, analysed_at: dt.datetime | None = None,
                run_id: str | None = None, only: list[str] | None = None):
        """Compute and publish the day's tables.

        All cells carry one instant, by default that of the publication, so
        they are newer than any that the store holds.  Only a run that is
        given the id of a stopped one resumes it; otherwise every run publishes.
        """
        analysed_at = analysed_at or dt.datetime.now(dt.timezone.utc)
        return analysis.analyse_day(
            self.segments.scan_day(day), yearly_weather(self.spark, self.data_dir, station, day, self.weather_root),
            day, self.cells, analysed_at, source_label(day),
            run_id=run_id or f"{day:%Y%m%d}-{station}-{new_attempt_id()}", only=only)


def analyse_day(spark: SparkSession, data_dir: str, day=None, station: str = MAIN_STATION) -> DataFrame:
    """The day's five tables as keyed measures, after enriching, analysing and publishing."""
    day = inputs.resolve_day(spark, data_dir, day)
    run = DayRun(spark, data_dir)
    run.ensure_segments(day)
    tables, _ = run.analyse(day, station)
    return analysis.keyed_measures(tables)


def publish_day_stats(spark: SparkSession, data_dir: str, day=None, station: str = MAIN_STATION) -> DataFrame:
    """The keyed store's current view after publishing one day (analysis time left out)."""
    day = inputs.resolve_day(spark, data_dir, day)
    run = DayRun(spark, data_dir)
    run.ensure_segments(day)
    run.analyse(day, station)
    return current_view(run.cells)


def republish_day(run: DayRun, day: dt.date, station: str, run_id: str,
                  analysed_at: dt.datetime | None = None) -> DataFrame:
    """Rerun a day's publication under the same run id: committed tables stay, the rest are published."""
    run.ensure_segments(day)
    run.analyse(day, station, analysed_at=analysed_at, run_id=run_id)
    return current_view(run.cells)


def publish_all_days(run: DayRun, station: str) -> None:
    """Publish every service day under one analysis time and remove what the store holds of these days beyond that.

    All tables become visible at once, so a stopped run changes nothing.
    """
    resume_enrichment(run.spark, run.data_dir, run.segments)
    days = sorted(run.segments.complete_days())
    if not days:
        return
    now = dt.datetime.now(dt.timezone.utc)
    tables = analysis.day_tables(run.segments.scan_all(), inputs.hourly_weather(run.spark, run.data_dir, station))
    source = F.concat(F.lit(SOURCE_PREFIX), F.col("service_date").cast("string"))
    cells = analysis.backfill_cells(tables, now, source).checkpoint()
    left_over = (run.cells.current().where(F.substring("row_key", 1, 9).isin([f"{day:%Y%m%d}_" for day in days]))
                 .join(cells, ["table_name", "row_key", "column"], "left_anti").withColumn("value", F.lit(None).cast("string")))
    run.cells.publish_at_once(f"backfill-{new_attempt_id()}", f"{days[0]:%Y%m%d}-{days[-1]:%Y%m%d}",
                              cells.unionByName(left_over).checkpoint(), now)


def publish_backfill(spark: SparkSession, data_dir: str, station: str = MAIN_STATION, work: str | None = None) -> DataFrame:
    """The store's measures after publishing every service day and removing leftovers of these days."""
    run = DayRun(spark, data_dir, work)
    publish_all_days(run, station)
    return audit.current_measures(run.cells.current())


def previous_local_day(trigger: dt.datetime, zone: str = DEFAULT_ZONE) -> dt.date:
    """The calendar date in ``zone`` of the trigger instant minus 24 hours."""
    if trigger.tzinfo is None:
        trigger = trigger.replace(tzinfo=dt.timezone.utc)
    return (trigger - dt.timedelta(hours=24)).astimezone(ZoneInfo(zone)).date()


def scheduled_previous_day_run(spark: SparkSession, data_dir: str, trigger: dt.datetime | None = None,
                               zone: str = DEFAULT_ZONE, station: str = MAIN_STATION,
                               work: str | None = None) -> DataFrame:
    """Scheduled entry: pick yesterday in ``zone``, enrich it if needed, then publish it.

    Without a trigger the run acts as if fired at 09:10 local time the day
    after the first service day.
    """
    if trigger is None:
        first = inputs.first_service_day(spark, data_dir)
        local = dt.datetime.combine(first + dt.timedelta(days=1), dt.time(9, 10), ZoneInfo(zone))
        trigger = local.astimezone(dt.timezone.utc)
    day = previous_local_day(trigger, zone)
    run = DayRun(spark, data_dir, work)
    run.ensure_segments(day)
    run.analyse(day, station)
    return current_view(run.cells)


# --- single steps of the analysis -------------------------------------------------------

def _day_segments(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Segments of one day, the day chosen in the scans of the pings."""
    return enrich_segments(ping_source.scan_ping_day(spark, ping_source.table_paths(data_dir), day))


def _day_tables(spark: SparkSession, data_dir: str, day, station: str):
    day = inputs.resolve_day(spark, data_dir, day)
    segs = _day_segments(spark, data_dir, day)
    return day, analysis.day_tables(segs, inputs.hourly_weather(spark, data_dir, station))


def row_key(spark: SparkSession, data_dir: str, day=None, station: str = MAIN_STATION) -> DataFrame:
    """The row keys of the day's five published tables, repeats kept."""
    _, tables = _day_tables(spark, data_dir, day, station)
    return analysis.table_row_keys(tables)


def add_lineage(spark: SparkSession, data_dir: str, day=None, analysed_at: dt.datetime | None = None,
                source_path: str | None = None) -> DataFrame:
    """The day's vehicle statistics with date key, one analysis time and the source path."""
    day = inputs.resolve_day(spark, data_dir, day)
    vehicle = stats.vehicle_stats(_day_segments(spark, data_dir, day))
    return cellops.with_lineage(vehicle, day, analysed_at or default_analysis_time(day),
                                source_path or source_label(day))


def encode_cells(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The day's vehicle statistics as id and stats text cells under their row keys."""
    day = inputs.resolve_day(spark, data_dir, day)
    vehicle = stats.vehicle_stats(_day_segments(spark, data_dir, day))
    return cellops.encode_cells(vehicle, cellops.TABLES["veh_stats"])


