"""A versioned keyed-cell store on plain Parquet files.

The store is a base table of cell versions (as an earlier system left it)
plus the versions this library publishes.  Each publication of one table
writes its cells, stamped with the run's ``written_at``, into a fresh attempt
folder and then appends a commit record naming the attempt.  Readers take
the base and every committed attempt; uncommitted attempts are invisible.

Upsert semantics follow from versioning: the current value of a cell is its
newest version, so a run replaces exactly the cells it writes, other keys
and days keep theirs, and a repeated run gives the same current view.  A
version without a value removes its cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from fleetspark import schemas
from fleetspark.operators import cells as cellops
from fleetspark.sources.marks import append_record, ensure_records, new_attempt_id, read_records

COMMITS = StructType([
    StructField("run_id", StringType()),
    StructField("table_name", StringType()),
    StructField("day_key", StringType()),
    StructField("attempt", StringType()),
    StructField("path", StringType()),
    StructField("committed_at", TimestampType()),
])
CELL_FILE = StructType([f for f in schemas.STAT_CELLS.fields if f.name != "table_name"])


class CellStore:
    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        ensure_records(spark, self.commits_path, COMMITS)

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        return read_records(self.spark, self.commits_path, COMMITS)

    def committed_tables(self, run_id: str, day_key: str) -> set[str]:
        """Tables a run has fully published for a day."""
        rows = (self.commits().where((F.col("run_id") == run_id) & (F.col("day_key") == day_key))
                .select("table_name").distinct().collect())
        return {r["table_name"] for r in rows}

    def stage(self, table: str, cells: DataFrame, written_at: dt.datetime) -> tuple[str, str]:
        """Write one table's cells to a fresh attempt folder, not yet visible."""
        attempt = new_attempt_id()
        path = f"{self.root}/table_name={table}/attempt={attempt}"
        # Sorted by key within files, so prefix scans skip most row groups.
        (cells.select("row_key", "column", "value", F.lit(written_at).cast("timestamp").alias("written_at"))
         .sortWithinPartitions("row_key", "column")
         .write.mode("errorifexists").parquet(path))
        return attempt, path

    def commit(self, run_id: str, table: str, day_key: str, attempt: str, path: str) -> None:
        append_record(self.spark, self.commits_path,
                      [(run_id, table, day_key, attempt, path, dt.datetime.now(dt.timezone.utc))], COMMITS)

    def publish(self, run_id: str, table: str, day_key: str, cells: DataFrame, written_at: dt.datetime) -> str:
        attempt, path = self.stage(table, cells, written_at)
        self.commit(run_id, table, day_key, attempt, path)
        return path

    def publish_at_once(self, run_id: str, day_key: str, cells: DataFrame, written_at: dt.datetime) -> None:
        """Publish cells of several tables, named by table_name, so that readers see all of them or none."""
        path = f"{self.root}/attempt={(attempt := new_attempt_id())}"
        (cells.select("table_name", "row_key", "column", "value", F.lit(written_at).cast("timestamp").alias("written_at"))
         .sortWithinPartitions("table_name", "row_key", "column")
         .write.mode("errorifexists").partitionBy("table_name").parquet(path))
        now = dt.datetime.now(dt.timezone.utc)
        tables = sorted(r["table_name"] for r in cells.select("table_name").distinct().collect())
        append_record(self.spark, self.commits_path,
                      [(run_id, t, day_key, attempt, f"{path}/table_name={t}", now) for t in tables], COMMITS)

    def published_versions(self) -> DataFrame:
        """Cell versions of all committed attempts, read in one scan."""
        paths = [r["path"] for r in self.commits().select("path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], schemas.STAT_CELLS)
        table_of_path = F.regexp_extract(F.col("_metadata.file_path"), r"table_name=([^/]+)", 1)
        return (self.spark.read.schema(CELL_FILE).parquet(*paths)
                .withColumn("table_name", table_of_path)
                .select(*[f.name for f in schemas.STAT_CELLS.fields]))

    def versions(self) -> DataFrame:
        published = self.published_versions()
        return published if self.base is None else self.base.unionByName(published)

    def current(self) -> DataFrame:
        """One row per cell that isn't removed: its newest value."""
        return (cellops.latest_versions(self.versions()).where(F.col("value").isNotNull())
                .select("table_name", "row_key", "column", "value"))


def current_view(store: CellStore, drop_columns: tuple[str, ...] = ("meta:AnalysisDate",)) -> DataFrame:
    """The store's current cells, leaving out per-run columns such as the analysis time."""
    cur = store.current()
    return cur.where(~F.col("column").isin(list(drop_columns))) if drop_columns else cur

