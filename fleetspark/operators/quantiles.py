"""Exact quantiles per group without holding any group in one task.

``percentile`` keeps every distinct value of a group in one buffer, so a
group holding a large share of the data lands in one task's memory.  Here
equal values are counted map-side, and the counts are sorted over the cluster
by group and value.  A large group then spans several parts of the sorted
table.  Running counts within each part, plus what earlier parts hold of the
group, tell which ranks every value covers.  Groups of all sizes take this way.

Quantiles interpolate linearly at position p(n - 1), as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import checkpoint_root

_GROUP = "_q_group"
_PART = "_q_part"


def _covered_ranks(counts: DataFrame) -> DataFrame:
    """Add ``_n``, the group's number of values, and ``_end``, how many lie at or below this value.

    ``counts`` has one row per group and value ``_v`` with its count ``_c`` and
    sorted part; parts are in the order of the values.
    """
    earlier = Window.partitionBy(_GROUP).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per group and part.
    held = counts.groupBy(_GROUP, _PART).agg(F.sum("_c").alias("_held")).select(
        _GROUP, _PART, F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_held").over(Window.partitionBy(_GROUP)).alias("_n"))
    in_part = Window.partitionBy(_GROUP, _PART).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("_up_to", F.sum("_c").over(in_part)).join(held, [_GROUP, _PART])
            .withColumn("_end", F.col("_before") + F.col("_up_to")))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per group: n and one column ``q_<p>`` per probability, linear interpolation at p(n - 1).

    Null and NaN values are skipped; null group values form their own group.
    """
    checkpoint_root(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
              .groupBy(F.struct(*group_cols).alias(_GROUP), F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c"))
              # The part is where a row happens to lie, so it is written down before it is used twice.
              .repartitionByRange(_GROUP, "_v").withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_c") <= rank) & (rank < F.col("_end")), F.col("_v")))

    places = {f"q_{p:g}".replace(".", "_"): F.lit(float(p)) * (F.col("_n") - 1) for p in probs}
    ends = [value_at(side(place)).alias(name + end) for name, place in places.items()
            for side, end in ((F.floor, "_low"), (F.ceil, "_high"))]

    def between(name: str, place: Column) -> Column:
        low, high = F.col(name + "_low"), F.col(name + "_high")
        return F.when(low == high, low).otherwise(low + (place - F.floor(place)) * (high - low)).alias(name)

    return (_covered_ranks(counts).groupBy(_GROUP).agg(F.max("_n").alias("_n"), *ends)
            .select(*[F.col(f"{_GROUP}.{c}").alias(c) for c in group_cols], F.col("_n").alias("n"),
                    *[between(name, place) for name, place in places.items()]))
