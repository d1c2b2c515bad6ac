"""Raw position reports: reading both file schemas into one typed table.

Poll files arrive with ``lon`` either as a double or, in drifted files, as a
two-member union ``struct<member0: double, member1: int>``.  Every reader here
passes an explicit schema, so the scan never infers a type, filters on
``service_date`` reach the files (partition pruning on partitioned layouts,
row-group skipping on Parquet), and only the needed columns are read.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructType

from fleetspark import schemas

PING_COLUMNS = [f.name for f in schemas.PINGS.fields]

# Long-format Avro readers: the short name needs the external module, the class
# name works whenever the Avro classes are on the classpath.
_AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

# Avro types of the columns in poll files.
AVRO_TYPES = {
    "batch_id": "long", "polled_at": {"type": "long", "logicalType": "timestamp-micros"}, "line": "string",
    "vehicle": "string", "brigade": "string", "time": "string", "lat": "double", "lon": "double",
}
# The names that the feed itself gives to these columns, where they differ in more than case.
FEED_NAMES = {"line": "Lines", "vehicle": "VehicleNumber"}
# The columns of a position report, which every poll file must have.
REPORTED = ("line", "vehicle", "brigade", "time", "lat", "lon")


def coordinate_as_double(c: Column, dtype) -> Column:
    """A coordinate of any stored type as a double.

    A union struct takes its first non-null member, so a double member wins
    over a whole-degree integer member; plain numbers are cast.
    """
    if isinstance(dtype, StructType):
        return F.coalesce(*[c.getField(f.name).cast("double") for f in dtype.fields])
    if isinstance(dtype, NumericType):
        return c.cast("double")
    raise TypeError(f"cannot read a coordinate from {dtype}")


def repair_union_coordinate(df: DataFrame, columns: Iterable[str] = ("lon", "lat")) -> DataFrame:
    """Replace union-typed (or integer) coordinates by plain doubles.

    A frame whose coordinates are already doubles is returned unchanged, the
    same object, so the repair is free on clean files.
    """
    fixes = {}
    for name in columns:
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        if isinstance(dtype, DoubleType):
            continue
        fixes[name] = coordinate_as_double(F.col(name), dtype)
    return df.withColumns(fixes) if fixes else df


def union_ping_batches(*batches: DataFrame) -> DataFrame:
    """Append ping batches of either schema by column name, keeping duplicates."""
    repaired = [repair_union_coordinate(b).select(*PING_COLUMNS) for b in batches]
    return reduce(lambda a, b: a.unionByName(b), repaired)


def read_parquet_pings(spark: SparkSession, path: str, drifted: bool = False) -> DataFrame:
    """One Parquet ping table with its explicit schema, longitude repaired."""
    schema = schemas.PINGS_DRIFT if drifted else schemas.PINGS
    return repair_union_coordinate(spark.read.schema(schema).parquet(path)).select(*PING_COLUMNS)


def read_pings(spark: SparkSession, paths: dict[str, bool] | Iterable[str]) -> DataFrame:
    """All pings of several Parquet tables, each read with its own schema.

    ``paths`` maps a path to True when its files carry the drifted union
    longitude; a plain list means all are clean.  The tables are appended by
    name, repeats kept.
    """
    items = paths.items() if isinstance(paths, dict) else ((p, False) for p in paths)
    frames = [read_parquet_pings(spark, p, drifted) for p, drifted in items]
    if not frames:
        return spark.createDataFrame([], schemas.PINGS)
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_paths(base_dir: str) -> dict[str, bool]:
    """The two ping tables of a data folder: clean files and drifted files."""
    return {f"{base_dir}/bus_pings.parquet": False, f"{base_dir}/bus_pings_drift.parquet": True}


def scan_ping_day(spark: SparkSession, paths: dict[str, bool] | Iterable[str], day) -> DataFrame:
    """One service day's raw pings from files of both schemas.

    The day filter is pushed into each scan.  A day with no rows gives an empty
    frame with the ping columns.
    """
    return read_pings(spark, paths).where(F.col("service_date") == F.lit(day).cast("date"))


def _avro(spark: SparkSession, directory: str, **options: str) -> DataFrame | None:
    """The Avro files of a folder; None if it is missing or empty."""
    for fmt in _AVRO_FORMATS:
        try:
            return spark.read.format(fmt).options(ignoreExtension="true", **options).load(directory)
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            # The short name is unknown without the external module.
            if fmt == _AVRO_FORMATS[-1]:
                raise


def read_avro_day(spark: SparkSession, directory: str, day) -> DataFrame:
    """One day directory of Avro poll files, drifting Lon types included.

    Columns may have our names or the feed's own, in any case, the same in all
    files.  A single scan with a reader schema declares ``lon`` a nullable
    double, so files written with double, int, float or union longitudes load
    together.  The columns of a position report have no default there, so each
    task finds out from a file's own schema if it lacks one, and the read
    fails; batch_id and polled_at may be missing and are null then.  An empty
    or missing directory gives an empty typed frame.
    """
    found = _avro(spark, directory)
    if found is None:
        return spark.createDataFrame([], schemas.PINGS)
    stored = {c.lower(): c for c in found.columns}
    names = {c: stored.get(c) or stored.get(FEED_NAMES.get(c, c).lower()) for c in AVRO_TYPES}
    if missing := [FEED_NAMES.get(c, c) for c in REPORTED if not names[c]]:
        raise ValueError(f"no column {', '.join(missing)} in {directory}, only {', '.join(found.columns)}")
    fields = [{"name": names[c] or c, "type": ["null", kind]} | ({} if c in REPORTED else {"default": None})
              for c, kind in AVRO_TYPES.items()]
    rows = _avro(spark, directory, avroSchema=json.dumps({"type": "record", "name": "ping", "fields": fields}))
    return rows.toDF(*AVRO_TYPES).withColumn("service_date", F.lit(day).cast("date")).select(*PING_COLUMNS)
