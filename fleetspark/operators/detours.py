"""Where vehicles leave their line's usual path, learned from all its trips.

A trip is a vehicle's day on one line.  The map is cut into cells; those that
enough of a line's trips cross are its usual path.  Pings away from it and from
the cells around it are off the path, and a run of them that comes back is a
detour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.enrich import REPORT_ORDER, SEQUENCE_GROUP
from fleetspark.operators.sequence import with_runs
from fleetspark.operators.weather_join import bounded_broadcast

# Cells are 1 / 200 degree high and wide: about 550 by 340 m in mid latitudes.
CELLS_PER_DEGREE = 200
TRIP = ["service_date", "vehicle", "line"]
CELL = ["cell_lat", "cell_lon"]
# Trips that a cell of a path needs at least, and cells that a detour does.
LEAST_TRIPS = 3
LEAST_CELLS = 3
# Path cells that are sent to every task; more are joined by shuffling.
MAX_BROADCAST_CELLS = 500_000


def with_cells(pings: DataFrame) -> DataFrame:
    """Placed pings that have a line, with the cell they lie in."""
    return pings.where(F.col("line").isNotNull()).withColumns(
        {cell: F.floor(F.col(x) * CELLS_PER_DEGREE) for cell, x in zip(CELL, ("lat", "lon"))})


def usual_paths(celled: DataFrame, one_in: int = 10) -> DataFrame:
    """The cells of every line's usual path, with how many of its trips cross each.

    A cell counts if at least three trips and one in ``one_in`` have a ping there.
    """
    crossed = celled.groupBy(*TRIP, *CELL).count()
    trips = celled.groupBy(*TRIP).count().groupBy("line").agg(F.count(F.lit(1)).alias("line_trips"))
    return (crossed.groupBy("line", *CELL).agg(F.count(F.lit(1)).alias("trips")).join(trips, "line")
            .where((F.col("trips") >= LEAST_TRIPS) & (F.col("trips") * one_in >= F.col("line_trips"))))


def detours(celled: DataFrame, paths: DataFrame) -> DataFrame:
    """Runs of a trip's pings off its line's path that cover three cells or more, left and come back from.

    left_ts, left_lat and left_lon are of the ping before the run, back_ts is of
    the one after.
    """
    around = F.explode(F.array(*[F.struct((F.col("cell_lat") + a).alias("cell_lat"), (F.col("cell_lon") + b).alias("cell_lon"))
                                 for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    near = paths.select("line", around.alias("cell")).select("line", "cell.*").distinct().withColumn("near", F.lit(True))
    marked = (celled.join(bounded_broadcast(near, MAX_BROADCAST_CELLS), ["line", *CELL], "left")
              .select(*SEQUENCE_GROUP, *REPORT_ORDER, F.col("near").isNull().alias("off")))
    leaves = F.col("off") & ~F.coalesce("left_off", F.lit(False))
    runs = with_cells(with_runs(marked, TRIP, REPORT_ORDER, ["off", "ts", "lat", "lon"], leaves, "run", prefix="left_",
                                secondary_col="lat"))
    # A run's group goes on to the next one, so its first ping on the path is where the vehicle came back.
    return (runs.where("run > 0").groupBy(*TRIP, "run")
            .agg(F.max(F.when(F.col("starts") == 1, F.struct("left_ts", "left_lat", "left_lon"))).alias("left"),
                 F.min(F.when(~F.col("off"), F.col("ts"))).alias("back_ts"),
                 F.count_distinct(F.when(F.col("off"), F.struct(*CELL))).alias("cells"))
            .where(F.col("left.left_ts").isNotNull() & F.col("back_ts").isNotNull() & (F.col("cells") >= LEAST_CELLS))
            .select(*TRIP, "left.*", "back_ts", "cells"))
