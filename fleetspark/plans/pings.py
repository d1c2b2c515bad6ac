"""Ping-level jobs: reading, repair, parsing, validation and per-segment columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.geo import haversine_m
from fleetspark.functions.timefmt import calendar_keys as calendar_fields
from fleetspark.functions.timefmt import parse_ping_time as parse_time
from fleetspark.operators import quality
from fleetspark.operators.enrich import enrich_segments, previous_ping as previous
from fleetspark.plans import inputs
from fleetspark.plans.inputs import MAIN_STATION
from fleetspark.sources import pings as ping_source


def scan_ping_day(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """One service day's raw pings from both file schemas, lon as a double."""
    day = inputs.resolve_day(spark, data_dir, day)
    return ping_source.scan_ping_day(spark, ping_source.table_paths(data_dir), day)


def repair_union_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drifted ping table with its union longitude turned into a double."""
    from fleetspark import schemas
    inputs.require_utc(spark)
    raw = spark.read.schema(schemas.PINGS_DRIFT).parquet(f"{data_dir}/bus_pings_drift.parquet")
    return ping_source.repair_union_coordinate(raw)


def union_ping_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ping tables appended by name, drift repaired, every row kept."""
    from fleetspark import schemas
    inputs.require_utc(spark)
    clean = spark.read.schema(schemas.PINGS).parquet(f"{data_dir}/bus_pings.parquet")
    drift = spark.read.schema(schemas.PINGS_DRIFT).parquet(f"{data_dir}/bus_pings_drift.parquet")
    return ping_source.union_ping_batches(clean, drift)


def parse_ping_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw time text and its strict parse, per row of the clean ping table."""
    from fleetspark import schemas
    inputs.require_utc(spark)
    raw = spark.read.schema(schemas.PINGS).parquet(f"{data_dir}/bus_pings.parquet")
    return raw.select("batch_id", "vehicle", "time", parse_time(F.col("time")).alias("ts"))


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day and hour of each ping's time, plus the service day's year."""
    p = inputs.pings(spark, data_dir).withColumn("ts", parse_time(F.col("time")))
    keys = calendar_fields(F.col("ts"))
    return p.select("batch_id", "vehicle", "ts", *[c.alias(n) for n, c in keys.items()],
                    F.year("service_date").alias("run_year"))


def previous_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ping with its vehicle's previous time and position that day."""
    return previous(inputs.pings(spark, data_dir)).select(
        "service_date", "vehicle", "batch_id", "line", "brigade", "ts", "lat", "lon",
        "prev_ts", "prev_lat", "prev_lon")


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ping's whole seconds since the vehicle's previous ping that day."""
    return inputs.segments(spark, data_dir).select(
        "service_date", "vehicle", "batch_id", "ts", "prev_ts", "delta_s")


def equirectangular_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ping's distance in metres from the vehicle's previous position."""
    return inputs.segments(spark, data_dir).select(
        "service_date", "vehicle", "batch_id", "lat", "lon", "prev_lat", "prev_lon", "delta_m")


def instant_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's speed in metres per second; null for zero or unknown durations."""
    return inputs.segments(spark, data_dir).select(
        "service_date", "vehicle", "batch_id", "ts", "delta_s", "delta_m", "speed_mps")


def custom_distance_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with the great-circle distance supplied as the distance function."""
    return enrich_segments(inputs.pings(spark, data_dir), distance=haversine_m).select(
        "service_date", "vehicle", "batch_id", "ts", "delta_s", "delta_m", "speed_mps")


def validate_pings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every ping with the reason it is quarantined, null when usable.

    Usable and quarantined rows are written apart (``outcome=valid/`` and
    ``outcome=quarantine/`` under ``out_root``, by default a new scratch
    folder), rows are counted per reason, and the result is read back from both.
    """
    from fleetspark.session import scratch_path
    root = out_root or scratch_path(spark, "validated-pings")
    quality.write_validated(inputs.pings(spark, data_dir), root)
    from fleetspark.schemas import PINGS
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType(PINGS.fields + [StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(root).select("batch_id", "service_date", "vehicle", "time", "reason")


def dedupe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per position report, first delivery kept."""
    return quality.dedupe_pings(inputs.pings(spark, data_dir))


def filter_implausible_segments(spark: SparkSession, data_dir: str, vmax_mps: float = quality.MAX_BUS_SPEED_MPS) -> DataFrame:
    """Segments flagged as zero fixes or faster than a bus can drive."""
    return quality.flag_implausible(inputs.segments(spark, data_dir), vmax_mps).select(
        "service_date", "vehicle", "batch_id", "ts", "delta_m", "speed_mps", "flag")


def silent_vehicle_gaps(spark: SparkSession, data_dir: str, gap_s: int = quality.SILENT_GAP_SECONDS) -> DataFrame:
    """Periods longer than the threshold in which a vehicle sent no report."""
    return quality.silent_gaps(inputs.segments(spark, data_dir), gap_s)


def vehicle_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive pings of a vehicle-day on one line and brigade."""
    return quality.line_runs(inputs.segments(spark, data_dir))


def cross_day_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings filed under a service day other than their own date, with the largest delay."""
    return quality.cross_day_pings(inputs.pings(spark, data_dir))


def missing_weather_hours(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    """Clock hours with pings but no observation of the station."""
    return quality.missing_weather_hours(inputs.pings(spark, data_dir), inputs.weather_obs(spark, data_dir), station)
