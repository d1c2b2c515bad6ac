"""Completion records: small Parquet tables that make multi-file writes atomic.

A writer puts its data in a fresh folder that no other attempt uses, then
appends one record naming that folder.  Readers only read folders that have
a record, so an attempt that stopped midway is never seen and nothing has to
be deleted.  The record tables hold one row per completed write and stay
small (days times tables times reruns).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def new_attempt_id() -> str:
    """A unique, time-ordered folder name for one write attempt."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def append_record(spark: SparkSession, path: str, rows: list[tuple], schema: StructType) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def ensure_records(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create the record table if it is missing: an empty append only adds its folder."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(path)


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return spark.createDataFrame([], schema)
        raise
