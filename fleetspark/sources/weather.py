"""Hourly weather: overlapping daily exports to one row per station hour.

Each morning's export re-fetches the last seven days, so one observed hour
appears in several exports and later exports revise recent values.  The
current value of an hour is the row of its most recent export.  Observation
times are local wall clock, like ping times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from fleetspark import schemas
from fleetspark.functions.timefmt import wall_date, wall_hour
from fleetspark.functions.weather import clean_number
from fleetspark.sources.marks import append_record, new_attempt_id, read_records

MEASURES = schemas.WEATHER_MEASURES
HOURLY_COLUMNS = ["date", "hour", *MEASURES]

# One row per hour bounds a station's weather by calendar time: a year is
# at most 8,784 rows, so this many rows covers decades and is safe to broadcast.
MAX_BROADCAST_HOURS = 24 * 366 * 30


def read_weather_obs(spark: SparkSession, path: str) -> DataFrame:
    """The export rows with their explicit schema; obs_ts as a wall-clock instant."""
    raw = spark.read.parquet(path)
    if raw.schema["obs_ts"].dataType.typeName() == "timestamp_ntz":
        # Zone-free text of the wall clock, pinned to UTC when parsed back.
        text = F.date_format(F.col("obs_ts"), "yyyy-MM-dd HH:mm:ss")
        raw = raw.withColumn("obs_ts", F.try_to_timestamp(F.concat(text, F.lit("+00:00")),
                                                          F.lit("yyyy-MM-dd HH:mm:ssxxx")))
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in schemas.WEATHER_OBS.fields])


def weather_lookback(obs: DataFrame, station: str, as_of, days: int = 7) -> DataFrame:
    """One station's rows from ``days`` before ``as_of`` onwards, no upper bound."""
    start = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    return obs.where((F.col("station") == station) & (F.col("obs_ts") >= start))


def as_wall_clock(obs: DataFrame) -> DataFrame:
    """obs_ts as it is stored: a wall-clock time without a zone."""
    return obs.withColumn("obs_ts", F.col("obs_ts").cast("timestamp_ntz"))


def latest_per_hour(obs: DataFrame) -> DataFrame:
    """Per station and obs_ts, the measures of the most recently fetched row.

    A max over struct(fetched_at, measures) per hour: combined map-side, and
    rows equal in fetched_at are copies, so the pick is deterministic.
    """
    return (obs.groupBy("station", "obs_ts")
            .agg(F.max(F.struct("fetched_at", *MEASURES)).alias("_latest"))
            .select("station", "obs_ts", "_latest.fetched_at",
                    *[F.col(f"_latest.{m}").alias(m) for m in MEASURES]))


def weather_date_hour(obs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Date and hour first, then ``columns`` unchanged; the time dropped."""
    return obs.select(wall_date(F.col("obs_ts")).alias("date"), wall_hour(F.col("obs_ts")).alias("hour"), *columns)


def clean_date_hour(obs: DataFrame) -> DataFrame:
    """Date and hour first, then the measures with NaN turned to null."""
    return obs.select(wall_date(F.col("obs_ts")).alias("date"),
                      wall_hour(F.col("obs_ts")).alias("hour"),
                      *[clean_number(F.col(m)).alias(m) for m in MEASURES])


def weather_hourly_latest(obs: DataFrame, station: str, year: int | None = None) -> DataFrame:
    """The station's hourly weather, one row per hour, latest export's values.

    With ``year`` only that calendar year is kept, as a yearly export holds.
    """
    picked = obs.where(F.col("station") == station)
    if year is not None:
        picked = picked.where(F.year(wall_date(F.col("obs_ts"))) == int(year))
    return clean_date_hour(latest_per_hour(picked))


def city_weather_hours(obs: DataFrame, stations: list[str] | None = None) -> DataFrame:
    """One row per hour that any station observed, each value from the first station that has it.

    ``stations`` gives the order of preference and leaves others out; without
    it all count, by station code.  Of a station's exports of an hour only the
    newest counts, even where an older one has a value that it lacks.
    """
    place = F.col("station")
    if stations is not None:
        obs = obs.where(F.col("station").isin(stations))
        place = F.array_position(F.array(*map(F.lit, stations)), F.col("station"))
    measures = ("prcp", "coco", "wind_speed", "temp")
    newest = obs.groupBy("station", "obs_ts").agg(F.max(F.struct("fetched_at", *measures)).alias("seen"))
    ranked = newest.select("obs_ts", "station", place.alias("place"), *[clean_number(F.col(f"seen.{m}")).alias(m) for m in measures])
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("place", c)))[c].alias(c)
    return ranked.groupBy("obs_ts").agg(*map(first, ("station", *measures))).select(
        wall_date(F.col("obs_ts")).alias("date"), wall_hour(F.col("obs_ts")).alias("hour"), "station", *measures)


def refresh_weather_export(obs: DataFrame, station: str, as_of, days: int = 7) -> DataFrame:
    """The export a run at ``as_of`` produces: lookback, latest per hour, date and hour first."""
    return clean_date_hour(latest_per_hour(weather_lookback(obs, station, as_of, days)))


def write_weather_csv(hourly: DataFrame, path: str, columns: list[str] = HOURLY_COLUMNS) -> str:
    """A headed CSV without an index column, in hour order, at a new ``path``.

    The export is at most 24 rows a day, so one ordered file is written.
    An export replaces the previous one through a record of the current one:
    see publish_weather_export.
    """
    (hourly.select(*columns).orderBy("date", "hour").coalesce(1)
     .write.mode("errorifexists").option("header", True).csv(path))
    return path


def read_weather_csv(spark: SparkSession, path: str, schema: StructType = schemas.WEATHER_HOURLY) -> DataFrame:
    """An hourly weather CSV export with the fixed schema."""
    return (spark.read.option("header", True).option("enforceSchema", True)
            .schema(schema).csv(path))


def scan_weather_csv(spark: SparkSession, path: str, day) -> DataFrame:
    """The exported CSV rows in the year of ``day``, typed by a fixed schema.

    Codes such as ``2.0`` read as doubles; empty fields read as null; header
    names match regardless of case because the schema is positional.
    """
    return read_weather_csv(spark, path).where(F.year("date") == F.year(F.lit(day).cast("date")))


def weather_revisions(obs: DataFrame, station: str | None = None) -> DataFrame:
    """Station hours whose precipitation or condition code changed between exports.

    One row per station and hour with more than one distinct prcp or coco
    value across its exports (null and NaN count as one missing value), with
    the values of the first and of the last export.
    """
    picked = obs if station is None else obs.where(F.col("station") == station)
    values = {c: clean_number(F.col(c)) for c in ("prcp", "coco")}
    changed = {c: F.count_distinct(F.coalesce(v.cast("string"), F.lit("missing"))) > 1 for c, v in values.items()}
    rows = F.struct("fetched_at", *[v.alias(c) for c, v in values.items()])
    return (as_wall_clock(picked).groupBy("station", "obs_ts")
            .agg(F.count(F.lit(1)).alias("exports"), F.min(rows).alias("first"), F.max(rows).alias("last"),
                 (changed["prcp"] | changed["coco"]).alias("changed"))
            .where("changed")
            .select("station", "obs_ts", "exports", F.col("first.prcp").alias("first_prcp"), F.col("last.prcp").alias("last_prcp"),
                    F.col("first.coco").alias("first_coco"), F.col("last.coco").alias("last_coco")))


EXPORTS = StructType([StructField("station", StringType()), StructField("path", StringType()),
                      StructField("exported_at", TimestampType())])


def publish_weather_export(hourly: DataFrame, root: str, station: str, columns: list[str] = HOURLY_COLUMNS) -> str:
    """Write an export and make it the station's current one, in place of the previous."""
    attempt = new_attempt_id()
    path = write_weather_csv(hourly, f"{root}/station={station}/run={attempt}", columns)
    append_record(hourly.sparkSession, f"{root}/_current", [(station, path, dt.datetime.now(dt.timezone.utc))], EXPORTS)
    return path


def current_weather_export(spark: SparkSession, root: str, station: str,
                           schema: StructType = schemas.WEATHER_HOURLY) -> DataFrame:
    """The station's current export; an error if there is none."""
    newest = (read_records(spark, f"{root}/_current", EXPORTS).where(F.col("station") == station)
              .agg(F.max(F.struct("exported_at", "path"))["path"].alias("path")).first())
    if newest["path"] is None:
        raise ValueError(f"no weather export for station {station} under {root}")
    return read_weather_csv(spark, newest["path"], schema)
