"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Two sets with a Jaccard similarity of at least t differ in at most
``d = (1 - t) / (1 + t) * (size_a + size_b)`` shingles.  The universe of
shingle hashes is cut into segments, as many as the sizes at hand need: by the
pigeonhole principle two similar sets agree in one segment, or differ by one
shingle in a segment that tolerates one.  Sets are indexed by the content of
their segments, with all one-deletion variants where a segment tolerates one,
and sets that meet in the index are compared in full.

Only components are wanted, so groups that meet in the index are not paired
off.  Equal sets are one set from the start.  Each set is compared with the
nearest of another component, by a parity sketch that can only understate how
far two sets differ; links join components, and this is repeated.  At last
every pair across components that its sketches don't rule out is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.tables import documents, fits_broadcast, stored
from fleetspark.llm.words import mix, split_words

#: Upper set sizes of the bands grow by this factor.
BAND_GROWTH = 1.5
#: Sets of a group that are laid side by side at once.
BLOCK_SETS = 4096
#: About so many bytes of sets or index entries leave a worker at a time.
SENT_BYTES = 4 << 20
#: Times that sets look for their nearest before all pairs left are compared.
ROUNDS = 2
#: What one chance meeting of two sets costs, in index entries.
MEETING_COST = 30.0


@dataclass(frozen=True)
class Similarity:
    """At least ``percent`` of the union of two sets of ``words``-word shingles is shared."""

    words: int = 5
    percent: int = 80

    def difference(self, sizes: int) -> int:
        """The most shingles in which similar sets can differ whose sizes sum to ``sizes``."""
        return sizes * (100 - self.percent) // (100 + self.percent)


@dataclass(frozen=True)
class Scheme:
    """How sets with sizes from ``low`` to ``high`` are indexed to meet each other."""

    number: int
    low: int
    high: int
    tolerant: int  # segments in which one shingle may differ
    exact: int  # segments that must agree
    spare: int  # exact segments that may be left out, if nearly empty
    thin: int  # the most shingles of a nearly empty segment


def allocate(number: int, low: int, high: int, difference: int) -> Scheme:
    """The cheapest segments by which sets that differ in ``difference`` shingles must meet.

    A tolerant segment covers two differences and costs an entry for each of
    its shingles; an exact one covers one and costs one entry.  Nearly empty
    segments agree by chance.  Exact segments in excess allow each set to
    leave out as many of these.
    """
    best = None
    for tolerant in range(0, min((difference + 2) // 2, 8) + 1):
        exact = max(0, difference + 1 - 2 * tolerant)
        spare, thin = _spare(low, tolerant, exact)
        count = tolerant + exact + spare
        chance = tolerant * _thin(low / count, 1) + (exact * _thin(low / count, 0) if thin < 0 else 0)
        cost = exact + spare + tolerant * (1 + (low + high) / 2 / count) + MEETING_COST * chance
        if best is None or cost < best[0]:
            best = cost, Scheme(number, low, high, tolerant, exact + spare, spare, thin)
    return best[1]


def _spare(low: int, tolerant: int, exact: int) -> tuple[int, int]:
    """Exact segments in excess that make up for the nearly empty ones, and how many shingles these have.

    More segments are emptier ones, so the number is raised until it holds.
    Where it never does for segments with one shingle, empty ones alone count.
    """
    for thin in (1, 0):
        spare = 0
        while spare <= exact:
            few = (exact + spare) * _thin(low / (tolerant + exact + spare), thin)
            if few + 2 * sqrt(few) <= spare or not exact:
                return spare, thin
            spare += 1
    return 0, -1


def _thin(mean: float, most: int) -> float:
    """How often a segment with ``mean`` shingles on average has ``most``, 0 or 1, at most."""
    return exp(-mean) * (1 + mean * most)


@lru_cache(maxsize=64)
def schemes(size: int, similarity: Similarity) -> tuple[Scheme, ...]:
    """The schemes that index a set of ``size`` shingles: its band's, and those across a band's border.

    Sets of one band share its scheme.  Sets on either side of a border meet
    in the border's scheme, which takes the sizes that can be similar across it.
    """
    share = similarity.percent / 100
    # Smaller sets are similar to equal ones only.
    low = ceil(share / (1 - share) - 1e-9)
    found, high, number = [], 2 * low, 0
    while low <= max(size / share, size) + 1:
        if low <= size <= high:
            found.append(allocate(number, low, high, similarity.difference(2 * high)))
        least, most = ceil(share * (high + 1)), int(high / share)
        if least <= size <= most:
            found.append(allocate(number + 1, least, most, similarity.difference(high + most)))
        low, high, number = high + 1, int(high * BAND_GROWTH) + 1, number + 2
    return tuple(found)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text the sorted hashes of its distinct shingles of ``width`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for part in split_words(texts):
        runs = part.hashes[: max(0, len(part.hashes) - width + 1)] * factors[0]
        for k in range(1, width):
            runs += part.hashes[k:len(runs) + k] * factors[k]
        runs = mix(runs)
        for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                yield mix(np.atleast_1d((part.hashes[a:b] * factors[:b - a]).sum() + np.uint64(b - a)))
            else:
                yield part.hashes[:0]


def set_number(shingles: np.ndarray) -> int:
    """A 63-bit number that equal sets share."""
    with np.errstate(over="ignore"):
        total = mix(shingles ^ np.uint64(0x5DEECE66D)).sum() + np.uint64(len(shingles))
    return int(mix(np.atleast_1d(total))[0] >> np.uint64(1))


def index_entries(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """The set's entries in the index, over all its schemes."""
    found = []
    spread = mix(shingles ^ np.uint64(0xA5A5A5A5))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
    for scheme in schemes(len(shingles), similarity):
        count = scheme.tolerant + scheme.exact
        # The sorted hashes are cut into ranges of the universe.
        cuts = np.searchsorted(shingles, (np.arange(1, count) * (2.0**64 / count)).astype(np.uint64))
        cuts = np.concatenate([[0], cuts, [len(shingles)]])
        sizes, content = np.diff(cuts), sums[cuts[1:]] - sums[cuts[:-1]]
        segment = np.arange(count, dtype=np.uint64) + np.uint64(scheme.number << 32)
        keep = np.ones(count, bool)
        thin = (sizes <= scheme.thin) & (np.arange(count) >= scheme.tolerant)
        if thin.sum() <= scheme.spare:
            keep = ~thin
        found.append(_entry(segment[keep], content[keep], sizes[keep]))
        if scheme.tolerant:
            inside = np.repeat(np.arange(scheme.tolerant), sizes[:scheme.tolerant])
            found.append(_entry(segment[inside], content[inside] - spread[:len(inside)], sizes[inside] - 1))
    return np.unique(np.concatenate(found)) if found else shingles[:0]


def _entry(segment: np.ndarray, content: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return mix(mix(content + sizes.astype(np.uint64)) ^ segment)


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_key, n_shingles and set_id (null for an empty set) of every row."""
    def measure(batches):
        for batch in batches:
            sets = [(len(x), set_number(x) if len(x) else None) for x in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([x for _, x in sets], pa.int64())], ["doc_id", "text_key", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        measure, "doc_id long, text_key long, n_shingles long, set_id long")


def _owned(entries: list[np.ndarray], owners: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [np.concatenate(entries).view(np.int64), np.repeat(np.array(owners), [len(x) for x in entries])], ["entry", "set_id"])


def set_index(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """entry and set_id for all sets; copies within a batch of rows are indexed once."""
    def index(batches):
        for batch in batches:
            seen, entries, owners, size = set(), [], [], 0
            for shingles in shingle_sets(batch["text"], similarity.words):
                if len(shingles) and (number := set_number(shingles)) not in seen:
                    seen.add(number)
                    entries.append(index_entries(shingles, similarity))
                    owners.append(number)
                    size += entries[-1].nbytes
                if size > SENT_BYTES:
                    yield _owned(entries, owners)
                    entries, owners, size = [], [], 0
            if owners:
                yield _owned(entries, owners)

    return docs.select("text").mapInArrow(index, "entry long, set_id long")


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each remainder of the hashes, whether an odd number of them has it.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    size = max(64, 1 << int(len(shingles)).bit_length())
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of equal length, that of the shortest."""
    width = min(map(len, sketches))
    rows = []
    for sketch in sketches:
        bits = np.frombuffer(sketch, np.uint8)
        while len(bits) > width:
            # Half as many remainders: two bits become their sum.
            bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
        rows.append(bits)
    return np.stack(rows).view(np.uint64)


def _in_columns(sets: list[tuple[int, int, bytes, bytes]]) -> pa.RecordBatch:
    kinds = {"set_id": pa.int64(), "size": pa.int64(), "sketch": pa.binary(), "shingles": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*sets), kinds.values())], list(kinds))


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """set_id, size, the parity sketch and the shingle hashes as bytes."""
    def give(batches):
        for batch in batches:
            seen, held, size = set(), [], 0
            for shingles in shingle_sets(batch["text"], width):
                if len(shingles) and (number := set_number(shingles)) not in seen:
                    seen.add(number)
                    held.append((number, len(shingles), parity_sketch(shingles), shingles.tobytes()))
                    size += shingles.nbytes
                if size > SENT_BYTES:
                    yield _in_columns(held)
                    held, size = [], 0
            if held:
                yield _in_columns(held)

    return docs.select("text").mapInArrow(give, "set_id long, size long, sketch binary, shingles binary")


def split_groups(met: DataFrame, sets: DataFrame, components: DataFrame | None) -> DataFrame:
    """The sets that meet in each entry of the index, as far as they are in several components.

    Large groups are cut into blocks, and every two blocks of one make a group.
    """
    placed = met.withColumn("component", F.col("set_id")) if components is None else met.join(
        components, met["set_id"] == components["node"], "left").select(
        "entry", "set_id", F.coalesce("component", "set_id").alias("component"))
    split = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count(F.lit(1)).alias("members")).where("low != high")
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    own = F.pmod(F.hash("set_id"), F.col("blocks"))
    return (placed.join(split.select("entry", blocks.alias("blocks")), "entry")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("entry", F.least(own, "other").alias("one"), F.greatest(own, "other").alias("two"), "set_id", "component")
            .join(sets.select("set_id", "size", "sketch"), "set_id"))


def pairs_apart(groups: DataFrame, similarity: Similarity, nearest: bool) -> DataFrame:
    """a, b and the least difference of sets of one group in different components that may be similar.

    With ``nearest`` each set is paired with one other only.
    """
    share = similarity.percent / 100

    def pair_off(ids, part, sizes, bits):
        # Some rows at a time are laid beside all, so a block's comparisons fit in memory.
        step = max(1, (1 << 19) // len(ids))
        for first in range(0, len(ids), step):
            rows = slice(first, first + step)
            off = np.bitwise_count(bits[rows, None] ^ bits[None]).sum(axis=2, dtype=np.int64)
            both = sizes[rows, None] + sizes[None]
            near = (part[rows, None] != part[None]) & (off <= similarity.difference(both)) & (
                np.minimum(sizes[rows, None], sizes[None]) >= share * np.maximum(sizes[rows, None], sizes[None]) - 1e-6)
            if nearest:
                off = np.where(near, off, np.iinfo(np.int64).max)
                one = np.flatnonzero(near.any(axis=1))
                two = off[one].argmin(axis=1)
            else:
                one, two = np.nonzero(near & (ids[rows, None] < ids[None]))
            if len(one):
                yield ids[rows][one], ids[two], off[one, two]

    def each_group(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = np.stack([np.asarray(held[x]) for x in ("entry", "one", "two")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            if len(cuts):
                yield from paired(held.slice(0, cuts[-1]).combine_chunks(), [0, *cuts])
                held = held.slice(cuts[-1])
        if held is not None and len(held):
            yield from paired(held.combine_chunks(), [0, len(held)])

    def paired(table, cuts):
        ids, part, sizes = (np.asarray(table[x]) for x in ("set_id", "component", "size"))
        sketches, found = table["sketch"].to_pylist(), []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found += pair_off(ids[a:b], part[a:b], sizes[a:b], sketch_matrix(sketches[a:b]))
        if found:
            pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*found, strict=True)]), axis=1)
            yield pa.RecordBatch.from_arrays(list(pairs), ["a", "b", "off"])

    return (groups.repartition("entry", "one", "two").sortWithinPartitions("entry", "one", "two")
            .mapInArrow(each_group, "a long, b long, off long"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar, by comparing them in full."""
    def compare(batches):
        for batch in batches:
            alike = []
            for a, b in zip(batch["in_a"], batch["in_b"], strict=True):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
                alike.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.filter(pa.array(alike, pa.bool_())).select(["a", "b"])

    sets = sets.select("set_id", "shingles")
    return (pairs.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
            .mapInArrow(compare, "a long, b long"))


def linked_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """node and component of every set that is linked with another."""
    index = set_index(docs, similarity)
    # Both uses of the index read one shuffle.
    dealt = index.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "entry")
    shared = dealt.groupBy("entry").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first != last")
    met = stored(dealt.join(shared.select("entry"), "entry").distinct(), "met")
    needed = stored(met.select("set_id").distinct(), "needed")
    if fits_broadcast(needed, 16):
        needed = F.broadcast(needed)
    sets = stored(full_sets(docs, similarity.words).join(needed, "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")
    components = None
    for step in range(ROUNDS + 1):
        pairs = pairs_apart(split_groups(met, sets, components), similarity, nearest=step < ROUNDS)
        if step < ROUNDS:
            pairs = pairs.groupBy("a").agg(F.min(F.struct("off", "b"))["b"].alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = stored(similar_pairs(pairs, sets, similarity.percent), "links")
        components = connected_components(found, components)
    return components


def near_duplicate_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles, component_id, text_key and group of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach; it is the row's
    own id where there is none, also for null and empty texts, which have no
    shingles, no links and a null ``group``.  ``group`` tells groups apart even
    where ids repeat or are null.  Other columns play no part.
    """
    sets = stored(document_sets(docs, similarity.words), "document-sets")
    linked = linked_sets(docs, similarity)
    placed = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least")) \
        .join(linked, F.col("set_id") == F.col("node"), "left") \
        .select("set_id", "least", F.coalesce("component", "set_id").alias("group"))
    named = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    return sets.join(placed.join(named, "group").select("set_id", "group", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "group")


def without_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest doc_id.

    Rows that agree in doc_id and text stay or go together.
    """
    groups = stored(near_duplicate_groups(docs, similarity).where("group IS NOT NULL")
                    .select("group", F.struct("doc_id", "text_key").alias("document")), "groups")
    first = groups.groupBy("group").agg(F.min("document").alias("first"))
    gone = stored(groups.join(first, "group").where("document != first").select("document.*").distinct(), "gone") \
        .toDF("gone_id", "gone_key")
    return docs.join(F.broadcast(gone) if fits_broadcast(gone, 24) else gone,
                     docs["doc_id"].eqNullSafe(F.col("gone_id")) & (F.xxhash64(docs["text"]) == F.col("gone_key")), "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their 4-word shingles."""
    return near_duplicate_groups(documents(spark, data_dir), Similarity(words=4, percent=85)).select(
        "doc_id", "n_shingles", "component_id")
