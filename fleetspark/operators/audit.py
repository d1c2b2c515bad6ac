"""Published statistics laid beside freshly computed ones, measure by measure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.cells import cell_number, latest_versions

MEASURE_KEY = ["table_name", "row_key", "measure"]
# Relative difference up to which two values count as equal; sums depend on the order of adding.
TOLERANCE = 1e-6


def current_measures(current: DataFrame) -> DataFrame:
    """The measures among the store's current cells; null if a cell is no number."""
    return current.where(F.col("column").startswith("stats:")).select(
        "table_name", "row_key", F.substr("column", F.lit(len("stats:") + 1)).alias("measure"), cell_number(F.col("value")).alias("value"))


def published_measures(cells: DataFrame, days: list[dt.date]) -> DataFrame:
    """The newest value of every stats cell whose row key begins with one of ``days``; null if it is no number."""
    stats = cells.where(F.col("column").startswith("stats:")
                        & F.substring("row_key", 1, 9).isin([f"{day:%Y%m%d}_" for day in days]))
    return current_measures(latest_versions(stats)).withColumnRenamed("value", "stored")


def compare_measures(stored: DataFrame, computed: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every measure of either side with both values and a status.

    ``stored`` has a stored and ``computed`` a value column; of computed rows
    with one key the greatest value counts.  The status is ``unpublished`` if
    only computed, ``orphan`` if only stored, ``changed`` if one value is null or
    they differ by more than ``tolerance`` of the greater, and else ``same``.
    """
    left = stored.withColumn("is_stored", F.lit(True))
    right = computed.groupBy(*MEASURE_KEY).agg(F.max("value").alias("computed")).withColumn("is_computed", F.lit(True))
    a, b = F.col("stored"), F.col("computed")
    apart = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
    status = (F.when(F.col("is_stored").isNull(), "unpublished").when(F.col("is_computed").isNull(), "orphan")
              .when((a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False)), "changed").otherwise("same"))
    return left.join(right, MEASURE_KEY, "full_outer").select(*MEASURE_KEY, "stored", "computed", status.alias("status"))


def status_counts(compared: DataFrame) -> DataFrame:
    """How many measures of each day and table have each status."""
    return compared.groupBy(F.substring("row_key", 1, 8).alias("day"), "table_name", "status").count()
