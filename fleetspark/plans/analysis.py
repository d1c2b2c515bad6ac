"""The daily analysis: five statistics tables for one service day, published as keyed cells.

Inputs are the day's stored segments (one partition read) and the station's
hourly weather for the day's year.  One pass over the segments gives stored
sums, from which each table is computed once and checkpointed, so the published
cells and the returned rows are the same.
Publication stages each table in its own attempt folder and commits it with
a record, so a stopped run leaves no partial table and a rerun publishes
only what is missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import cells as cellops
from fleetspark.operators import stats
from fleetspark.operators.weather_join import join_hourly_weather
from fleetspark.session import checkpoint_root
from fleetspark.sources.store import CellStore

MEASURE_ORDER = {name: list(spec.measures) for name, spec in cellops.TABLES.items()}


def day_tables(segments: DataFrame, hourly: DataFrame) -> dict[str, DataFrame]:
    """The five published tables from segments of one or more days and hourly weather.

    Segments meet the weather once; their sums per vehicle and weather are
    stored, and all tables are rolled up from them.
    """
    checkpoint_root(segments.sparkSession)
    totals = stats.vehicle_weather_totals(join_hourly_weather(segments, hourly, how="left")).checkpoint()
    vehicle, weather = stats.vehicle_stats(totals), totals.where("has_weather")
    return {
        "veh_stats": vehicle,
        "line_stats": stats.line_stats(vehicle),
        "bus_weather_stats": stats.vehicle_condition_stats(weather),
        "bus_weather_wind_stats": stats.vehicle_wind_stats(weather),
        "bus_weather_line_stats": stats.line_rain_stats(stats.vehicle_rain_stats(weather)),
    }


def keyed_measures(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, row key and measure, with the measure as a double."""
    frames = []
    for name, df in tables.items():
        spec = cellops.TABLES[name]
        entries = [F.struct(F.lit(q).alias("measure"), F.col(c).cast("double").alias("value"))
                   for c, q in spec.measures.items()]
        frames.append(df.select(F.lit(name).alias("table_name"), cellops.row_key(df, spec).alias("row_key"),
                                F.explode(F.array(*entries)).alias("_m"))
                      .select("table_name", "row_key", "_m.measure", "_m.value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_keys(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [df.select(F.lit(name).alias("table_name"), cellops.row_key(df, cellops.TABLES[name]).alias("row_key"))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_cells(name: str, df: DataFrame, day: dt.date | Column, analysed_at: dt.datetime, source_path: str | Column) -> DataFrame:
    """A table's rows with lineage, as meta, id and stats cells under their row keys."""
    spec = cellops.TABLES[name]
    return cellops.encode_cells(cellops.with_lineage(df, day, analysed_at, source_path), spec)


def backfill_cells(tables: dict[str, DataFrame], analysed_at: dt.datetime, source_path: Column) -> DataFrame:
    """Cells of tables that span several days, with table_name.

    Rows can share a key, as a missing line and one called None do; of their
    cells the one with the greatest number stays.
    """
    cells = reduce(DataFrame.unionByName, [
        table_cells(name, df, F.col("service_date"), analysed_at, source_path).withColumn("table_name", F.lit(name))
        for name, df in tables.items()])
    return cells.groupBy("table_name", "row_key", "column").agg(
        F.max(F.struct(cellops.cell_number(F.col("value")).alias("number"), "value"))["value"].alias("value"))


@dataclass
class Publication:
    run_id: str
    day_key: str
    published: list[str]
    skipped: list[str]


def publish_tables(store: CellStore, tables: dict[str, DataFrame], day: dt.date, run_id: str,
                   analysed_at: dt.datetime, source_path: str, only: list[str] | None = None) -> Publication:
    """Upsert the day's tables, skipping those this run already committed.

    Each table is staged, then committed; ``only`` limits the run to the
    first tables of a list, which is how an interrupted run looks.
    """
    day_key = day.strftime("%Y%m%d")
    done = store.committed_tables(run_id, day_key)
    published, skipped = [], []
    for name in cellops.TABLE_ORDER:
        if name not in tables or (only is not None and name not in only):
            continue
        if name in done:
            skipped.append(name)
            continue
        cells = table_cells(name, tables[name], day, analysed_at, source_path)
        store.publish(run_id, name, day_key, cells, analysed_at)
        published.append(name)
    return Publication(run_id, day_key, published, skipped)


def analyse_day(segments: DataFrame, hourly: DataFrame, day: dt.date, store: CellStore,
                analysed_at: dt.datetime | None = None, source_path: str = "", run_id: str | None = None,
                only: list[str] | None = None) -> tuple[dict[str, DataFrame], Publication]:
    """Compute and publish the day's five tables; return them and what was published.

    ``segments`` are the day's stored segments, ``hourly`` the station's
    hourly weather for the day's year.  One analysis time stamps every row
    and every cell version of the run; a rerun under the same ``run_id``
    publishes only the tables not yet committed.
    """
    analysed_at = analysed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = run_id or f"{day.strftime('%Y%m%d')}-{analysed_at.strftime('%Y%m%dT%H%M%S%f')}"
    day_segments = segments.where(F.col("service_date") == F.lit(day))
    tables = {name: table.checkpoint(eager=True) for name, table in day_tables(day_segments, hourly).items()}
    return tables, publish_tables(store, tables, day, run_id, analysed_at, source_path, only=only)


