"""Exact top-k search by inner product with a pivot table.

For a query q and a vector v, 2 q.v = |q|^2 + |v|^2 - |q - v|^2, and for every
pivot p the distance |q - v| is at least | |q - p| - |v - p| |.  The distances
of all vectors to the pivots are computed once; per query, the greatest of the
pivots' lower bounds gives an upper bound of the inner product.  Candidates are
evaluated in the order of their bounds, until no bound left can reach the
k-th best score.

Vectors lie in blocks, each with its distances to the pivots.  Every block of
queries meets every block of vectors once, one block of queries after another,
so a task holds the best k of one such block only.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.tables import stored

PIVOTS = 32
#: Components of a block, in bytes.
BLOCK_BYTES = 2 << 20
#: Sums of doubles are exact for whole numbers up to this.
EXACT = 2.0**53
BLOCK = "size int, rows binary, ids binary, vectors binary, distances binary"


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every vector to every pivot, one pivot at a time to save memory."""
    return np.stack([np.sqrt(((vectors - pivot) ** 2).sum(axis=1)) for pivot in pivots], axis=1)


def _blocks(pivots: dict[int, np.ndarray]):
    """Cuts vectors into blocks of one length: numbers, ids, components and distances to the pivots as bytes."""
    def cut(batches):
        for batch in batches:
            lengths = np.asarray(batch["size"])
            for size in np.unique(lengths):
                part, most = batch.filter(pa.array(lengths == size)), max(1, BLOCK_BYTES // (8 * int(size)))
                for start in range(0, len(part), most):
                    rows = part.slice(start, most)
                    values = np.asarray(rows["vector"].flatten(), np.int64)
                    distances = pivot_distances(values.reshape(-1, size).astype(float), pivots[size])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)], pa.int32()), *[pa.array([np.ascontiguousarray(x).tobytes()]) for x in (
                            np.asarray(rows["row"], np.int64), np.asarray(rows["vec_id"], np.int64), values, distances)]],
                        ["size", "rows", "ids", "vectors", "distances"])

    return cut


class VectorBlock:
    """A block read back, with the squared length of each vector."""

    def __init__(self, row: dict, prefix: str = ""):
        self.rows, self.ids = (np.frombuffer(row[prefix + x], np.int64) for x in ("rows", "ids"))
        self.whole = np.frombuffer(row[prefix + "vectors"], np.int64).reshape(len(self.rows), -1)
        self.vectors = self.whole.astype(float)
        self.distances = np.frombuffer(row[prefix + "distances"], float).reshape(len(self.rows), -1)
        self.squares = (self.vectors**2).sum(axis=1)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest whole-number scores, ties to the smaller id."""
    return np.lexsort((ids, ~scores))[:k]


def search_block(queries: VectorBlock, q: int, block: VectorBlock, scores: np.ndarray, ids: np.ndarray, k: int):
    """Scores and ids of query ``q``'s best ``k`` vectors, of those given and those of ``block``.

    The query's own row is no candidate.
    """
    together = block.squares + queries.squares[q]
    bound = (together - np.abs(block.distances - queries.distances[q]).max(axis=1) ** 2) / 2
    bound += 1e-9 * together + 1  # above any rounding
    # No partial sum of a product exceeds the product of the lengths.
    small = np.sqrt(block.squares.max() * queries.squares[q]) < EXACT
    order, done, step = np.argsort(-bound), 0, max(256, 4 * k)
    while done < len(order) and (len(scores) < k or bound[order[done]] >= scores[-1]):
        new = order[done:done + step]
        new = new[block.rows[new] != queries.rows[q]]
        # Whole numbers wrap around on the way, which leaves a result that fits 64 bits exact.
        products = block.vectors[new] @ queries.vectors[q] if small else block.whole[new] @ queries.whole[q]
        scores, ids = np.append(scores, products.astype(np.int64)), np.append(ids, block.ids[new])
        best = best_of(scores, ids, k)
        scores, ids = scores[best], ids[best]
        done += step
        step *= 2
    return scores, ids


def top_k(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the highest inner product.

    Both tables have row (a number of the row's own), vec_id and vector (an
    array of whole numbers).  A query meets all rows but its own, also further
    ones with its id; vectors of another length have no product with it.
    Ties go to the smaller vec_id.  Inner products are exact and must fit 64 bits.
    """
    spark = vectors.sparkSession
    measured = vectors.select("row", "vec_id", "vector", F.size("vector").alias("size")).where("size > 0")
    # A fixed number of pivots of each length, drawn by hash.
    drawn = measured.withColumn("place", F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("row"), "row")))
    table = defaultdict(list)
    for r in drawn.where(F.col("place") <= pivots).select("size", "vector").collect():
        table[r["size"]].append(r["vector"])
    table = {size: np.array(x, float) for size, x in table.items()}
    shards, columns = int(spark.conf.get("spark.sql.shuffle.partitions")), ("rows", "ids", "vectors", "distances")
    blocks = measured.mapInArrow(_blocks(table), BLOCK).withColumn("shard", F.pmod(F.xxhash64("rows"), F.lit(shards)))
    asked = (queries.select("row", "vec_id", "vector", F.size("vector").alias("size")).where("size > 0")
             .join(F.broadcast(spark.createDataFrame([(x,) for x in table], "size int")), "size", "left_semi")
             .mapInArrow(_blocks(table), BLOCK).select("size", *[F.col(x).alias(f"query_{x}") for x in columns])
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))))

    def search(batches):
        meetings = (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist())
        for _, same in groupby(meetings, lambda row: row["query_rows"]):
            own = None
            for row in same:
                if own is None:
                    own = VectorBlock(row, "query_")
                    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own.rows)
                block = VectorBlock(row)
                best = [search_block(own, q, block, *held, k) for q, held in enumerate(best)]
            counts = [len(scores) for scores, _ in best]
            yield pa.RecordBatch.from_arrays(
                [np.repeat(own.rows, counts), np.repeat(own.ids, counts), np.concatenate([ids for _, ids in best]),
                 np.concatenate([scores for scores, _ in best])], ["query_row", "query_id", "vec_id", "score"])

    # A merge join lets each block of queries meet all blocks of its shard before the next one comes.
    found = asked.hint("merge").join(blocks, ["shard", "size"]).mapInArrow(
        search, "query_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one.

    Components are scaled by 1024 and rounded down, so scores are exact.
    Vectors that are null or hold a null or non-finite component are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = stored(spark.read.parquet(f"{data_dir}/embeddings.parquet").where(F.col("embedding").isNotNull() & sound)
                     .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), whole.alias("vector")),
                     "vectors")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)
