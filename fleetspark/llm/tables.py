"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import scratch_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    a plan that uses the frame twice runs its work once.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


BROADCAST_BYTES = 32 * 1024 * 1024


def fits_broadcast(frame: DataFrame, row_bytes: int, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether a stored frame of ``row_bytes`` a row is small enough to send to every executor."""
    return frame.count() * row_bytes <= limit_bytes


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a shared folder and the folder's path there, for tasks that write files of their own."""
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, read straight from files, with a doc_number that is unique and the same on every read.

    It is the place of the row's file among the files of the table, then the
    row's place in the file, so it doesn't depend on how a scan is split.
    """
    spark = docs.sparkSession
    # Only names come to the driver, which lists the files of every scan itself.
    paths = sorted(r.file_path for r in docs.select("_metadata.file_path").distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), "file_number long, file_path string")
    if sum(map(len, paths)) + 100 * len(paths) <= BROADCAST_BYTES:
        files = F.broadcast(files)
    located = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                          F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
    return located.join(files, "file_path").select(
        (F.shiftleft("file_number", 40) + F.col("row_index")).alias("doc_number"), "document.*")
