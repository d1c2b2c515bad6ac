"""The segment store: one folder per service day, written once per day.

Layout: ``root/service_date=D/attempt=A/`` holds the Parquet files of one
write attempt, and ``root/_complete`` records each finished attempt.  A day
is complete when it has a record; readers see only recorded attempts, so a
stopped write leaves nothing visible and a rerun simply writes a new attempt.
An existing complete day is never written again: a rerun's rows go to a
timestamped backup folder outside the store root, and its path is returned.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from fleetspark import schemas
from fleetspark.sources.marks import append_record, ensure_records, new_attempt_id, read_records

COMPLETE = StructType([
    StructField("service_date", DateType()),
    StructField("attempt", StringType()),
    StructField("path", StringType()),
    StructField("rows", LongType()),
    StructField("completed_at", TimestampType()),
])


@dataclass
class DayWrite:
    """Outcome of writing one day: where the rows went and how many."""
    service_date: dt.date
    path: str
    rows: int
    backup: bool


class SegmentStore:
    def __init__(self, spark: SparkSession, root: str, backup_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.backup_root = (backup_root or f"{self.root}-backup").rstrip("/")
        ensure_records(spark, self.marks_path, COMPLETE)

    @property
    def marks_path(self) -> str:
        return f"{self.root}/_complete"

    def completions(self) -> DataFrame:
        return read_records(self.spark, self.marks_path, COMPLETE)

    def complete_days(self) -> set[dt.date]:
        """Days with a finished write (a small table: one row per day and attempt)."""
        return {r["service_date"] for r in self.completions().select("service_date").distinct().collect()}

    def _day_folder(self, day: dt.date) -> str:
        return f"{self.root}/service_date={day.isoformat()}"

    def write_day(self, segments: DataFrame, day: dt.date) -> DayWrite:
        """Write one day's segments, counting rows as they are written.

        A complete day is left as it is and the rows go to a backup folder
        named by the write time instead.
        """
        rows = segments.where(F.col("service_date") == F.lit(day)).drop("service_date")
        counter = Observation(f"rows_{day.isoformat().replace('-', '')}_{new_attempt_id()[-8:]}")
        observed = rows.observe(counter, F.count(F.lit(1)).alias("rows"))
        if day in self.complete_days():
            stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
            path = f"{self.backup_root}/service_date={day.isoformat()}/written={stamp}"
            observed.write.mode("errorifexists").parquet(path)
            return DayWrite(day, path, int(counter.get["rows"]), backup=True)
        attempt = new_attempt_id()
        path = f"{self._day_folder(day)}/attempt={attempt}"
        observed.sortWithinPartitions("vehicle", "ts").write.mode("errorifexists").parquet(path)
        n = int(counter.get["rows"])
        append_record(self.spark, self.marks_path,
                      [(day, attempt, path, n, dt.datetime.now(dt.timezone.utc))], COMPLETE)
        return DayWrite(day, path, n, backup=False)

    def write_days(self, segments: DataFrame, days: list[dt.date] | None = None) -> list[DayWrite]:
        """Write several days, each its own attempt and record.

        With ``days`` None, every service day present is written.  Each day
        is one filtered write of the (checkpointed) input, so a failure
        leaves the finished days recorded and only the rest to redo.
        """
        if days is None:
            days = sorted(r["service_date"] for r in segments.select("service_date").distinct().collect())
        return [self.write_day(segments, d) for d in days]

    def write_partitioned(self, segments: DataFrame, skip_complete: bool = True) -> list[DayWrite]:
        """All missing days in one distributed write partitioned by service_date.

        Days already complete are filtered out first, so a restart writes only
        what is missing and a second restart writes nothing.  Each day gets its
        completion record after the whole write succeeded; per-day row counts
        come from the written files.
        """
        done = self.complete_days() if skip_complete else set()
        todo = segments.where(~F.col("service_date").isin(sorted(done))) if done else segments
        attempt = new_attempt_id()
        path = f"{self.root}/_bulk/attempt={attempt}"
        # Sorting within tasks keeps one open file per task and day, and gives
        # row groups tight vehicle and time ranges for later filters.
        (todo.sortWithinPartitions("service_date", "vehicle", "ts")
         .write.mode("errorifexists").partitionBy("service_date").parquet(path))
        counts = (self.spark.read.schema(schemas.SEGMENTS).parquet(path)
                  .groupBy("service_date").agg(F.count(F.lit(1)).alias("rows")).collect())
        now = dt.datetime.now(dt.timezone.utc)
        records = [(r["service_date"], attempt, f"{path}/service_date={r['service_date'].isoformat()}",
                    int(r["rows"]), now) for r in counts]
        if records:
            append_record(self.spark, self.marks_path, records, COMPLETE)
        return [DayWrite(r[0], r[2], r[3], backup=False) for r in records]

    def scan_day(self, day: dt.date) -> DataFrame:
        """Exactly the stored rows of one day; backups are not read.

        Only the recorded attempt folder of that day is listed and read.
        A day never written gives an empty frame with the segment columns.
        """
        marks = (self.completions().where(F.col("service_date") == F.lit(day))
                 .orderBy(F.col("completed_at").desc()).limit(1).collect())
        if not marks:
            return self.spark.createDataFrame([], schemas.SEGMENTS)
        path = marks[0]["path"]
        day_schema = StructType([f for f in schemas.SEGMENTS.fields if f.name != "service_date"])
        return (self.spark.read.schema(day_schema).parquet(path)
                .withColumn("service_date", F.lit(day).cast("date"))
                .select(*schemas.SEGMENT_COLUMNS))

    def scan_all(self) -> DataFrame:
        """The latest complete attempt of every recorded day, in one scan."""
        latest: dict[dt.date, tuple] = {}
        for m in self.completions().collect():
            if m["service_date"] not in latest or m["completed_at"] > latest[m["service_date"]][1]:
                latest[m["service_date"]] = (m["path"], m["completed_at"])
        if not latest:
            return self.spark.createDataFrame([], schemas.SEGMENTS)
        day_schema = StructType([f for f in schemas.SEGMENTS.fields if f.name != "service_date"])
        paths = [latest[d][0] for d in sorted(latest)]
        day_of_path = F.regexp_extract(F.col("_metadata.file_path"), r"service_date=([0-9-]+)", 1).cast("date")
        return (self.spark.read.schema(day_schema).parquet(*paths)
                .withColumn("service_date", day_of_path).select(*schemas.SEGMENT_COLUMNS))
