"""The keyed statistics store: row keys, text cells and versioned reads.

A published table is a set of cells ``(table_name, row_key, column, value,
written_at)`` where ``column`` is ``family:qualifier`` and every value is
text (null written ``None``).  A cell may have several versions; the current
value is the one with the greatest ``written_at``.  Publishing appends newer
versions, so the same run repeated gives the same current view, and keys the
run does not write keep their cells.

Reads of the current view are one aggregate per cell, a max over
struct(written_at, value), combined map-side.  Record rebuilding groups the
few cells of one row key; a key holds at most one cell per column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import schemas
from fleetspark.functions.timefmt import date_key

NONE_TEXT = "None"


@dataclass(frozen=True)
class TableSpec:
    """How one statistics table is published.

    ``key`` lists the row-key parts in order; ``ids`` and ``measures`` map our
    column names to the published qualifiers of the families id and stats.
    """
    name: str
    key: tuple[str, ...]
    ids: dict[str, str]
    measures: dict[str, str]


# Lineage columns of every published row and their qualifiers.
META = {"analysed_at": "AnalysisDate", "source_path": "BusDataSource"}

_VEHICLE_IDS = {"service_date": "Date", "line": "Lines", "vehicle": "VehicleNumber", "brigade": "Brigade"}
_VEHICLE_MEASURES = {"total_km": "TotalDist_km", "total_h": "TotalTime_h", "avg_kmph": "AvgSpeed_kmph"}

TABLES: dict[str, TableSpec] = {
    "veh_stats": TableSpec(
        "veh_stats", ("service_date", "line", "vehicle", "brigade"),
        _VEHICLE_IDS, _VEHICLE_MEASURES),
    "line_stats": TableSpec(
        "line_stats", ("service_date", "line"),
        {"service_date": "Date", "line": "Lines"},
        {"line_total_km": "TotalDistLine_km", "line_total_h": "TotalTimeLine_h",
         "line_avg_kmph": "AvgSpeedLine_kmph"}),
    "bus_weather_stats": TableSpec(
        "bus_weather_stats", ("service_date", "line", "coco", "vehicle", "brigade"),
        {**_VEHICLE_IDS, "coco": "coco"}, _VEHICLE_MEASURES),
    "bus_weather_wind_stats": TableSpec(
        "bus_weather_wind_stats", ("service_date", "line", "vehicle", "brigade", "wind"),
        {**_VEHICLE_IDS, "wind": "Wind"}, _VEHICLE_MEASURES),
    "bus_weather_line_stats": TableSpec(
        "bus_weather_line_stats", ("service_date", "line", "rain"),
        {"service_date": "Date", "line": "Lines", "rain": "Rain"},
        {"line_total_km": "TotalDistLine_km", "line_avg_km": "AvgDistLine_km",
         "line_avg_h": "AvgTimeLine_h", "line_avg_kmph": "AvgSpeedLine_kmph"}),
}
TABLE_ORDER = ["veh_stats", "line_stats", "bus_weather_stats", "bus_weather_wind_stats", "bus_weather_line_stats"]


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schemas.STAT_CELLS.fields])


def cell_text(c: Column, dtype_name: str | None = None) -> Column:
    """A value as cell text: dates as yyyyMMdd, timestamps in ISO form, null as None."""
    if dtype_name == "date":
        text = date_key(c)
    elif dtype_name == "timestamp":
        text = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NONE_TEXT))


def cell_number(value: Column) -> Column:
    """A cell's text as a double; null if it is no number."""
    return F.nanvl(value.try_cast("double"), F.lit(None).cast("double"))


def row_key(df: DataFrame, spec: TableSpec) -> Column:
    """The composite key: parts joined by ``_``, null parts written None, no escaping."""
    types = dict((f.name, f.dataType.typeName()) for f in df.schema.fields)
    return F.concat_ws("_", *[cell_text(F.col(c), types[c]) for c in spec.key])


def with_lineage(df: DataFrame, day, analysed_at, source_path: str) -> DataFrame:
    """Add the run's date key, one analysis time and the source path to every row."""
    return df.withColumns({
        "date_key": date_key(F.lit(day).cast("date")),
        "analysed_at": F.lit(analysed_at).cast("timestamp"),
        "source_path": F.lit(source_path).cast("string"),
    })


def family_of(qualifier: str, spec: TableSpec) -> str:
    """Family of a qualifier in a table, matched ignoring case; an unknown one is an error."""
    for family, columns in (("id", spec.ids), ("stats", spec.measures), ("meta", META)):
        if qualifier.lower() in (q.lower() for q in columns.values()):
            return family
    raise ValueError(f"column {qualifier!r} has no family in table {spec.name}")


def published_columns(df: DataFrame, spec: TableSpec, ignore: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """(our column, qualifier) pairs of ``df``; a column the table does not publish is an error."""
    names = {**spec.ids, **spec.measures, **META}
    unknown = [c for c in df.columns if c not in names and c not in ignore]
    if unknown:
        raise ValueError(f"columns {unknown} have no family in table {spec.name}")
    return [(c, names[c]) for c in df.columns if c in names]


def encode_cells(df: DataFrame, spec: TableSpec, ignore: tuple[str, ...] = ("date_key",)) -> DataFrame:
    """Statistics rows to ``(row_key, column, value)`` text cells.

    Every column becomes one cell per row, its family looked up by qualifier
    ignoring case; columns in ``ignore`` are skipped and any other unknown
    column is an error.  The unpivot is a projection: no shuffle.
    """
    types = dict((f.name, f.dataType.typeName()) for f in df.schema.fields)
    pairs = published_columns(df, spec, ignore)
    cells = [F.struct(F.lit(f"{family_of(q, spec)}:{q}").alias("column"),
                      cell_text(F.col(c), types[c]).alias("value")) for c, q in pairs]
    return (df.select(row_key(df, spec).alias("row_key"), F.explode(F.array(*cells)).alias("_cell"))
            .select("row_key", "_cell.column", "_cell.value"))


def latest_versions(cells: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per (table_name, row_key, column): the newest version's value and time."""
    aggs = [F.max(F.struct("written_at", "value")).alias("_v")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = (cells.groupBy("table_name", "row_key", "column").agg(*aggs)
           .select("table_name", "row_key", "column", "_v.value", "_v.written_at",
                   *(["versions"] if with_count else [])))
    return out


def as_of(cells: DataFrame, instant) -> DataFrame:
    """The store as it stood at ``instant``: newest version written at or before it."""
    seen = cells.where(F.col("written_at") <= F.lit(instant).cast("timestamp"))
    return latest_versions(seen).select("table_name", "row_key", "column", "value")


def qualifier(column: Column) -> Column:
    """Text after the first colon of ``family:qualifier``."""
    return F.regexp_extract(column, r"^[^:]*:(.*)$", 1)


def decode_records(current: DataFrame) -> DataFrame:
    """One record per (table_name, row_key): qualifier to value of the current cells.

    ``current`` holds one version per cell; a row key has at most one cell
    per column, so each group is bounded by the table's column count.
    """
    return (current.groupBy("table_name", "row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct(qualifier(F.col("column")), F.col("value"))))
                 .alias("record")))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Records rebuilt from the newest version of each cell."""
    return decode_records(latest_versions(cells))


def scan_key_prefix(cells: DataFrame, table: str, prefix: str) -> DataFrame:
    """Rows of ``table`` whose key starts with ``prefix`` (plain text, case-sensitive).

    ``startswith`` is pushed to the Parquet scan as a string-prefix filter;
    ``_`` and ``%`` are not wildcards here.
    """
    picked = cells.where((F.col("table_name") == table) & F.col("row_key").startswith(prefix))
    return decode_cells(picked).select("row_key", "record")


def preview_by_key(scanned: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows of a prefix scan in row-key byte order."""
    return scanned.orderBy("row_key").limit(n)
