"""Report numbers: box-plot summaries, histograms and rankings.

These run over statistics rows (one per vehicle-day and condition, or per
line-day), whose count is bounded by fleet size times days, not by the raw
report volume.  Every step is an aggregate, a join with a per-group table of
a few rows, or a second aggregate; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.quantiles import exact_quantiles

BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"]
WHISKER_IQR = 1.5
HISTOGRAM_BINS = 10
# Rank accuracy of approximate quartiles: error at most n / accuracy ranks.
APPROX_ACCURACY = 10_000


def usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def drop_missing(stats: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither null nor NaN; zeros stay."""
    return stats.where(usable(F.col(column)))


def box_summary(df: DataFrame, value: str, by: Sequence[str] = (), approx: bool = False,
                keep_empty: bool = False) -> DataFrame:
    """Tukey box numbers of ``value`` per group of ``by``.

    Quartiles interpolate linearly at position p(n - 1) of the sorted values,
    computed by ``exact_quantiles`` so that no group is held in one task (or
    come from ``percentile_approx`` sketches when ``approx``); whiskers are the most
    extreme values within 1.5 IQR of the box; outliers count the values beyond
    them.  With ``keep_empty`` and no grouping, an input without values still
    gives one row with n = 0 and nulls.
    """
    by = list(by)
    # Several passes follow; the values (statistics rows) are cut from their
    # lineage once instead of recomputing the statistics for each pass.
    vals = df.where(usable(F.col(value))).select(*by, F.col(value).cast("double").alias("_v")).checkpoint(eager=True)
    if approx:
        quartiles = F.percentile_approx("_v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), APPROX_ACCURACY)
        q = (vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), quartiles.alias("_q"))
             .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    else:
        # Exact quartiles without holding a large group (a band can be a third
        # of all rows) in one task.
        keys = by or ["_all"]
        src = vals if by else vals.withColumn("_all", F.lit(1))
        q = (exact_quantiles(src, keys, "_v", [0.25, 0.5, 0.75])
             .select(*by, "n", F.col("q_0_25").alias("q1"), F.col("q_0_5").alias("median"),
                     F.col("q_0_75").alias("q3")))
    fences = q.select(*by, "q3", "q1",
                      (F.col("q1") - WHISKER_IQR * (F.col("q3") - F.col("q1"))).alias("_lo_fence"),
                      (F.col("q3") + WHISKER_IQR * (F.col("q3") - F.col("q1"))).alias("_hi_fence"))
    # One row per group: broadcast, so the values are not shuffled for the join.
    marked = vals.join(F.broadcast(fences), by, "inner") if by else vals.crossJoin(F.broadcast(fences))
    inside = (F.col("_v") >= F.col("_lo_fence")) & (F.col("_v") <= F.col("_hi_fence"))
    whiskers = marked.groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_hi"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("long").alias("outliers"))
    out = (q.join(whiskers, by, "inner") if by else q.crossJoin(whiskers)).select(*by, *BOX_COLUMNS)
    if keep_empty and not by:
        empty = df.sparkSession.range(1).select(
            F.lit(0).cast("long").alias("n"), *[F.lit(None).cast("double").alias(c) for c in BOX_COLUMNS[1:-1]],
            F.lit(None).cast("long").alias("outliers"))
        out = out.unionByName(empty.join(out.select(F.lit(1).alias("_any")).limit(1), how="left_anti"))
    return out


def histogram(df: DataFrame, value: str, by: Sequence[str], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram per group over the group's own [min, max].

    Equal bounds widen by 0.5 each way.  Bin b covers [lo + (b-1)w, lo + bw),
    the last bin also holds the maximum; empty bins are kept, so every group
    has ``bins`` rows and its counts sum to its number of values.
    """
    by = list(by)
    vals = df.where(usable(F.col(value))).select(*by, F.col(value).cast("double").alias("_v")).checkpoint(eager=True)
    rng = vals.groupBy(*by).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    bounds = rng.select(
        *by,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    edge = lambda b: F.col("_lo") + (b - 1) * F.col("_w")  # lower edge of bin b
    raw_bin = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1).cast("int")))
    # One correction step keeps the bin consistent with the edges as computed.
    fixed = (F.when((raw_bin > 1) & (F.col("_v") < edge(raw_bin)), raw_bin - 1)
             .when((raw_bin < bins) & (F.col("_v") >= edge(raw_bin + 1)), raw_bin + 1)
             .otherwise(raw_bin))
    counts = (vals.join(F.broadcast(bounds), by, "inner")
              .groupBy(*by, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, [*by, "bin"], "left")
            .select(*by, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def mean_by(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(alias))


def top_k(df: DataFrame, score: str, tie: str, k: int = 10) -> DataFrame:
    """The k rows with the largest score, ties by ``tie`` ascending, ranked 1..k.

    The limit runs first (a bounded top-k per partition, then a merge), so
    the ranking window only ever sees k rows.
    """
    top = df.orderBy(F.col(score).desc_nulls_last(), F.col(tie).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc_nulls_last(), F.col(tie).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)
