"""Centroid clustering of whole-number vectors, each vector searching few centroids.

Let S be the sum of a vector's n components and V the length of its
deviations from their mean.  Then for a vector x and a centroid c

    |x - c|^2  >=  (S_x - S_c)^2 / n  +  (V_x - V_c)^2

A vector meets the centroids outward from its own mean.  The first part alone
ends the search, since it only grows from there; both parts together reject
single centroids; the rest are measured exactly in whole numbers.

Only sums leave the tasks: one row a centroid and batch, added up by Spark.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import stored

#: Up to this size of components, squared distances of up to 1,000 components fit in 64 bits.
SMALL = 2**25
#: Vectors compared at a time.
BLOCK_ROWS = 4096
#: The greatest distance that a long column can hold; greater ones are given as this.
MOST = 2**63 - 1
TOTALS = "cluster int, n long, sums array<decimal(38,0)>"


def _shape(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every vector the component sum over sqrt(n), and the length of its deviations from the mean."""
    values = vectors.astype(float)
    mean = values.mean(axis=1)
    return mean * np.sqrt(values.shape[1]), np.sqrt(((values - mean[:, None]) ** 2).sum(axis=1))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and its squared distance; equal distances go to the smaller number."""
    if max(np.abs(vectors.astype(float)).max(initial=0), np.abs(centroids.astype(float)).max()) > SMALL:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    sums, lengths = _shape(vectors)
    of_sums, of_lengths = _shape(centroids)
    # Above any rounding of the two bounds' parts.
    slack = 1e-12 * vectors.shape[1] * (np.abs(sums) + lengths + np.abs(of_sums).max() + of_lengths.max())[:, None]
    by_mean = np.maximum(np.abs(sums[:, None] - of_sums) - slack, 0) ** 2
    by_both = by_mean + np.maximum(np.abs(lengths[:, None] - of_lengths) - slack, 0) ** 2
    outward = np.argsort(by_mean, axis=1, kind="stable")

    first = outward[:, 0]
    best = first.copy()
    distance = ((vectors - centroids[first]) ** 2).sum(axis=1)
    searching = np.arange(len(vectors))
    for step in range(1, len(centroids)):
        candidate = outward[searching, step]
        open_still = by_mean[searching, candidate] <= distance[searching].astype(float)
        searching, candidate = searching[open_still], candidate[open_still]
        if not len(searching):
            break
        close = by_both[searching, candidate] <= distance[searching].astype(float)
        rows, measured = searching[close], candidate[close]
        found = ((vectors[rows] - centroids[measured]) ** 2).sum(axis=1)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (measured < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows] = measured[nearer], found[nearer]
    return best, distance


def _blocks(batch: pa.RecordBatch, size: int):
    """Rows of a batch, a block at a time, with their vectors as a matrix."""
    for start in range(0, len(batch), BLOCK_ROWS):
        rows = batch.slice(start, BLOCK_ROWS)
        yield rows, np.asarray(rows["vector"].flatten(), np.int64).reshape(len(rows), size)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """By centroid how many vectors are nearest to it and the sums of their components."""
    size = centroids.shape[1]

    def add_up(batches):
        for batch in batches:
            for _, block in _blocks(batch, size):
                cluster, _ = nearest_centroids(block, centroids)
                # Halves of the numbers are added apart, as their sums can't leave 64 bits.
                high, low = block >> 32, block & 0xFFFFFFFF
                names = np.unique(cluster)
                sums = [[Decimal((int(h) << 32) + int(l)) for h, l in
                         zip(high[cluster == c].sum(axis=0), low[cluster == c].sum(axis=0))] for c in names]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int32()), pa.array([int((cluster == c).sum()) for c in names], pa.int64()),
                     pa.array(sums, pa.list_(pa.decimal128(38, 0)))], ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, TOTALS)
    summed = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    return {r["cluster"]: (r["n"], [int(x) for x in r["sums"]]) for r in summed.collect()}


def cluster_vectors(vectors: DataFrame, first: list[list[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance of every vector, and the centroids after ``rounds`` rounds.

    ``vectors`` has vec_id and vector, arrays of whole numbers, all as long as
    those of ``first``, the centroids to begin with.  Each round gives every
    vector to its nearest centroid and moves the centroids to the rounded-down
    means of their vectors; one without vectors stays.  Repeated rows count as
    often as they occur.  Only one row a centroid comes to the driver.
    """
    centroids = np.array(first, np.int64)
    for _ in range(rounds):
        for cluster, (n, sums) in _totals(vectors, centroids).items():
            centroids[cluster] = [total // n for total in sums]

    def assign(batches):
        for batch in batches:
            for rows, block in _blocks(batch, centroids.shape[1]):
                cluster, distance = nearest_centroids(block, centroids)
                yield pa.RecordBatch.from_arrays(
                    [rows["vec_id"], pa.array(cluster, pa.int32()), pa.array(np.minimum(distance, MOST).astype(np.int64))],
                    ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = 40, rounds: int = 5, size: int = 64,
                       scale: int = 256, seed: int = 2) -> DataFrame:
    """Every embedding of ``size`` sound components with its cluster, distance and inertia.

    Components are scaled and rounded down.  The first centroids are drawn by
    a hash of ``seed`` and vec_id.  Embeddings that are null, of another
    length or hold a null or non-finite component are left out; without any
    other there are no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = (spark.read.parquet(f"{data_dir}/embeddings.parquet")
               .where((F.size("embedding") == size) & sound).select("vec_id", whole.alias("vector")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return vectors.select("vec_id", *[F.lit(0).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    found, centroids = cluster_vectors(vectors, [r["vector"] for r in first], rounds)
    found = stored(found, "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = spark.createDataFrame(
        [(c, min(total, MOST), min(sum(inertia.values()), MOST), ",".join(map(str, centroids[c])))
         for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid string")
    # One row a cluster.
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
