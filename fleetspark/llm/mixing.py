"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the total size by its weight, but never more than
``max_repeats`` times its own size; what it cannot take goes to the others by
weight.  A source's documents are then laid end to end, each as long as its
expected number of copies, and marks are set one unit apart from one random
offset.  A document is emitted once for every mark that falls on it, so its
copies differ from the expected number by less than one and a source's total
by less than one document of each size class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.tables import documents

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are whole multiples of 1/UNIT, so sums are exact in any order.
UNIT = 1 << 24
SLICES = 64

MIX_TARGETS_SQL = r"""
WITH sized AS (
  SELECT source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
  SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
         [5, 2, 1][1 + (row_number() OVER (ORDER BY encode(source) NULLS LAST) - 1) % 3] AS weight
  FROM sized GROUP BY source
), levels AS (
  SELECT 3.0 * b.source_size / b.weight AS level FROM sources b WHERE b.source_size > 0
), filled AS (
  SELECT level, (SELECT sum(least(3.0 * source_size, level * weight)) FROM sources) AS amount FROM levels
), low AS (
  SELECT coalesce(max(level), 0) AS level FROM filled WHERE amount <= (SELECT sum(source_size) FROM sources)
)
SELECT source, source_size,
       CASE WHEN 3.0 * source_size <= low.level * weight THEN 3.0 * source_size
            ELSE weight * ((SELECT sum(source_size) FROM sources)
                 - coalesce((SELECT sum(3.0 * source_size) FROM sources WHERE 3.0 * source_size <= low.level * weight), 0))
                 / (SELECT sum(weight) FROM sources WHERE 3.0 * source_size > low.level * weight)
       END AS target
FROM sources, low
"""


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """One row per source: source_size and the target it is to reach.

    ``sizes`` has source and source_size.  Sources take ``weights`` in turn, by
    code point, a null source last.  With level x, a source gets
    ``min(max_repeats * source_size, x * weight)``; the one level at which
    these sum to the whole size is where repeated resharing ends.  Works on
    one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
    ).withColumn("cap", F.col("source_size") * float(max_repeats))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    open_level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onwards)
    # The first source that stays under its cap at the level of the rest sets the level of them all.
    levels = ranked.withColumn("open_level", open_level)
    level = F.min(F.when(F.col("cap") >= F.col("open_level") * F.col("weight"), F.struct(
        F.col("cap") / F.col("weight"), F.col("open_level").alias("level")))).over(everything)["level"]
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float] = (5.0, 2.0, 1.0), max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """``docs`` (with source and size) plus source_size, target and copies.

    Documents are laid out by size class, then by a hash slice of the class, so
    no task holds a whole source; per-class sums, one row each, give every
    slice its start.  The same rows give the same copies on every run.  Null
    sizes count as 0 and null sources are one source.  Columns of ``docs`` named
    like the added ones are replaced.  Copies of one row may get different
    numbers of copies, as they lie next to each other.
    """
    keys = ["_source", "_class", "_slice"]
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    placed = (docs.drop("source_size", "target", "copies")
              .withColumn("_size", F.coalesce(F.col("size"), F.lit(0)).cast("long"))
              .withColumn("_hash", row_hash)
              # A null source needs a key of its own that no text can equal.
              .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
              .withColumn("_class", F.floor(F.log2(F.col("_size") + 1) * 8).cast("int"))
              .withColumn("_slice", F.pmod("_hash", F.lit(SLICES)).cast("int")))
    slices = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("_size").alias("slice_size"))
    sources = (slices.groupBy("_source").agg(F.sum("slice_size").alias("source_size"))
               .withColumn("source", F.when(F.col("_source") != "", F.expr("substring(_source, 2)"))))
    rate = F.when(F.col("source_size") > 0,
                  F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    targets = source_targets(sources, list(weights), max_repeats).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        "source_size", "target", rate.alias("_rate"))
    earlier = Window.partitionBy("_source").orderBy("_class", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.join(targets, "_source").select(
        *keys, "source_size", "target", "_rate",
        (F.coalesce(F.sum(F.col("rows") * F.col("_rate")).over(earlier), F.lit(0))
         + F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(UNIT))).alias("_start"))
    within = Window.partitionBy(*keys).orderBy("_size", "_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_start") + F.sum("_rate").over(within)
    copies = (F.floor(F.col("_end") / UNIT) - F.floor((F.col("_end") - F.col("_rate")) / UNIT)).cast("long")
    return (placed.join(starts, keys).withColumn("_end", end).withColumn("copies", copies)
            .drop(*keys, "_size", "_hash", "_rate", "_start", "_end"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a 5 : 2 : 1 mix of the sources takes.

    One row per document: doc_id, its size in words, its source's size and
    target, the words taken with repeats counted, and the copies.
    """
    sizes = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes.checkpoint()).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
