"""Passages that repeat across a corpus, found with a sparse suffix array.

A passage repeats exactly where every run of words as long as the shortest
passage looked for occurs again.  Each run has a minimiser: its sixteen-word gram
with the smallest hash.  The choice depends on the words alone, so equal runs
have equal minimisers, and only suffixes that start at one are kept.  Those whose
gram no other place has drop out.  The others are sorted, so that suffixes with
the same beginning are neighbours, and each is compared with its neighbours to
the right and, before the suffix, to the left.

Neighbours show every match of a gram with few holders.  Where a common phrase
gives the gram thousands of holders, the partners of a passage can lie far apart
in the array; there, all runs with that minimiser are counted over the corpus,
and those that occur once drop out.  Matches of one text that overlap or touch
are one passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.tables import documents, fits_broadcast, numbered, stored
from fleetspark.llm.words import mix, split_words

GRAM = 16
#: Neighbours that a suffix is compared with on either side; grams with more holders are common.
NEIGHBOURS = 8
#: Grams with more than this share of all kept places, so at most its inverse in number, are joined by broadcast.
HOT_SHARE = 0.001
#: Suffixes handed on at a time.
BATCH_SUFFIXES = 10_000
#: Runs of words handed on at a time, give or take a text.
BATCH_RUNS = 500_000


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each word on."""
    if len(hashes) < length:
        return hashes[:0]
    runs, width = hashes, 1
    while width < length:
        # The second half overlaps the first if the length is no power of two.
        step = min(width, length - width)
        runs = mix(runs[:-step] * np.uint64(3) + mix(runs[step:]))
        width += step
    return runs


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def minimisers(hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words where a text's minimisers start, and the grams there."""
    width = least_words - GRAM + 1
    if len(hashes) < least_words:
        return np.zeros(0, np.int64), hashes[:0]
    grams = _runs(hashes, GRAM)
    smallest = _slide(grams, width, np.minimum)
    # A gram is kept if it is the smallest of any window that it lies in.
    edge = np.zeros(width - 1, np.uint64)
    kept = np.flatnonzero(_slide(np.concatenate([edge, smallest, edge]), width, np.maximum) == grams)
    return kept, grams[kept]


def _texts(batch, column: str = "text"):
    for part in split_words(batch[column]):
        for k, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True)):
            yield part.first + k, part.hashes[a:b]


def kept_grams(docs: DataFrame, least_words: int) -> DataFrame:
    """doc_number, place and gram of every minimiser."""
    def keep(batches):
        for batch in batches:
            numbers, found = np.asarray(batch["doc_number"]), []
            for k, hashes in _texts(batch):
                places, grams = minimisers(hashes, least_words)
                found.append((np.full(len(places), numbers[k]), places.astype(np.int32), grams.view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found, strict=True)],
                                                 ["doc_number", "place", "gram"])

    return docs.select("doc_number", "text").mapInArrow(keep, "doc_number long, place int, gram long")


def shared_places(grams: DataFrame, neighbours: int) -> DataFrame:
    """For every text the places whose gram others have too: of grams with few holders as ``rare``, of others as ``common``."""
    holders = stored(grams.groupBy("gram").count().where("count > 1"), "holders")
    least = grams.count() * HOT_SHARE
    hot = grams.join(F.broadcast(holders.where(F.col("count") > least)), "gram")
    others = grams.join(holders.where(F.col("count") <= least), "gram")
    few = F.col("count") <= neighbours + 1
    return hot.unionByName(others).groupBy("doc_number").agg(
        F.collect_list(F.when(few, F.col("place"))).alias("rare"), F.collect_list(F.when(~few, F.col("place"))).alias("common"))


def _binary(words: np.ndarray) -> pa.Array:
    """Rows of a matrix of 32-bit numbers as binary values."""
    ends = np.arange(len(words) + 1, dtype=np.int32) * np.int32(4 * words.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(words))])


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint32).reshape(len(values), width)


def kept_suffixes(docs: DataFrame, least_words: int) -> DataFrame:
    """The suffixes at the ``rare`` places of every text, as far as a run with that minimiser can reach.

    ``after`` has the words from the place on and ``before`` those in front of
    it, nearest first, four bytes each and zero beyond the text's ends; ``left``
    is the number of words from the place to the end of the text.
    """
    reach = least_words - GRAM

    def keep(batches):
        for batch in batches:
            for k, hashes in _texts(batch):
                words = np.maximum(hashes >> np.uint64(32), 1).astype(np.uint32)
                padded = np.concatenate([np.zeros(reach, np.uint32), words, np.zeros(least_words, np.uint32)])
                around = np.lib.stride_tricks.sliding_window_view(padded, reach + least_words)
                grams, all_places = _runs(hashes, GRAM).view(np.int64), batch["rare"][k].values.to_numpy()
                for first in range(0, len(all_places), BATCH_SUFFIXES):
                    places = all_places[first:first + BATCH_SUFFIXES]
                    near = around[places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams[places]), _binary(near[:, reach:]), _binary(near[:, :reach][:, ::-1]),
                         pa.array(np.full(len(places), batch["doc_number"][k].as_py())), pa.array(places),
                         pa.array((len(words) - places).astype(np.int32))],
                        ["gram", "after", "before", "doc_number", "place", "left"])

    return docs.select("doc_number", "rare", "text").mapInArrow(
        keep, "gram long, after binary, before binary, doc_number long, place int, left int")


def _in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many numbers each two rows share from their start on."""
    return np.logical_and.accumulate(a == b, axis=1).sum(axis=1, dtype=np.int32)


def _extended(suffixes: pa.Table, least_words: int, neighbours: int) -> pa.RecordBatch:
    """The widest match around each of some sorted suffixes that has one of ``least_words`` with a neighbour."""
    gram, place, left = (suffixes[c].to_numpy() for c in ("gram", "place", "left"))
    after, before = _matrix(suffixes["after"], least_words), _matrix(suffixes["before"], least_words - GRAM)
    back, ahead = np.zeros_like(place), np.zeros_like(place)
    for step in range(1, min(neighbours + 1, len(gram))):
        one = np.flatnonzero(gram[step:] == gram[:-step])
        if not len(one):
            break
        other = one + step
        ahead_by = np.minimum(_in_common(after[one], after[other]), np.minimum(left[one], left[other]))
        back_by = np.minimum(_in_common(before[one], before[other]), np.minimum(place[one], place[other]))
        long = ahead_by + back_by >= least_words
        for side in (one[long], other[long]):
            back[side] = np.maximum(back[side], back_by[long])
            ahead[side] = np.maximum(ahead[side], ahead_by[long])
    found = ahead > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(suffixes["doc_number"].to_numpy()[found]), pa.array((place - back)[found]), pa.array((place + ahead)[found])],
        ["doc_number", "first", "last"])


def neighbour_matches(suffixes: DataFrame, least_words: int, neighbours: int) -> DataFrame:
    """doc_number, first and last (exclusive) of what suffixes have in common with their neighbours in sorted order."""
    def compare(batches):
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            # Suffixes of the last gram wait for those in the next batch.
            grams = rows["gram"].to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))
            if cut:
                yield _extended(rows.slice(0, cut), least_words, neighbours)
            held = rows.slice(cut)
        if held is not None:
            yield _extended(held, least_words, neighbours)

    return suffixes.repartition("gram").sortWithinPartitions("gram", "after").mapInArrow(
        compare, "doc_number long, first int, last int")


def candidate_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """For every text the runs whose minimiser is at one of its ``common`` places: where they start, and their hashes."""
    def table(found) -> pa.RecordBatch:
        numbers, starts, runs = zip(*found, strict=True)
        ends = np.cumsum([0, *map(len, starts)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(starts).astype(np.int32)),
             pa.ListArray.from_arrays(ends, np.concatenate(runs).view(np.int64))], ["doc_number", "starts", "runs"])

    def find(batches):
        for batch in batches:
            found, size = [], 0
            for k, hashes in _texts(batch):
                grams = _runs(hashes, GRAM)
                smallest = _slide(grams, least_words - GRAM + 1, np.minimum)
                starts = np.flatnonzero(np.isin(smallest, grams[batch["common"][k].values.to_numpy()]))
                found.append((batch["doc_number"][k].as_py(), starts, _runs(hashes, least_words)[starts]))
                size += len(starts)
                if size >= BATCH_RUNS:
                    yield table(found)
                    found, size = [], 0
            if found:
                yield table(found)

    return docs.select("doc_number", "common", "text").mapInArrow(
        find, "doc_number long, starts array<int>, runs array<long>")


def joined_runs(runs: DataFrame, least_words: int) -> DataFrame:
    """doc_number, first and last (exclusive) of the passages that runs make up, without those numbered in ``single``."""
    def join(batches):
        for batch in batches:
            numbers, firsts, lasts = [], [], []
            for number, starts, single in zip(*(batch[c] for c in ("doc_number", "starts", "single")), strict=True):
                starts = starts.values.to_numpy()
                if single.is_valid:
                    starts = np.delete(starts, single.values.to_numpy())
                if len(starts):
                    parted = np.flatnonzero(np.diff(starts) > least_words)
                    firsts.append(starts[np.append(0, parted + 1)])
                    lasts.append(starts[np.append(parted, -1)] + np.int32(least_words))
                    numbers.append(np.full(len(parted) + 1, number.as_py()))
            if numbers:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in (numbers, firsts, lasts)],
                                                 ["doc_number", "first", "last"])

    return runs.select("doc_number", "starts", "single").mapInArrow(join, "doc_number long, first int, last int")


def merged(matches: DataFrame) -> DataFrame:
    """Matches of one text that overlap or touch, as one."""
    in_order = Window.partitionBy("doc_number").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = matches.withColumn("opens", F.when(F.col("first") <= before, 0).otherwise(1))
    return (opens.withColumn("passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_number", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("passage"))


def repeated_passages(docs: DataFrame, least_words: int = 50, neighbours: int = NEIGHBOURS) -> DataFrame:
    """doc_number, first and last (exclusive), in words, of the passages that occur elsewhere too.

    ``docs`` has doc_number (unique, the same on every read) and text.  Words
    are separated by white space and compared without case.  A passage has at
    least ``least_words`` words and occurs again in another text or elsewhere
    in the same one.  Null, empty and shorter texts have none.  ``neighbours``
    decides how the work is shared between comparing and counting, not the result.
    """
    grams = stored(kept_grams(docs, least_words), "grams")
    places = stored(shared_places(grams, neighbours), "places")
    few = fits_broadcast(places, 200)
    texts = docs.select("doc_number", "text").join(F.broadcast(places) if few else places, "doc_number")
    matches = neighbour_matches(kept_suffixes(texts.where("size(rare) > 0"), least_words), least_words, neighbours)
    runs = stored(candidate_runs(texts.where("size(common) > 0"), least_words), "runs")
    # A run that occurs once is found by its count alone, so no run, however common, has to meet its copies in one task.
    single = runs.select("doc_number", F.posexplode("runs").alias("k", "run")).groupBy("run").agg(
        F.count("*").alias("n"), F.min("doc_number").alias("doc_number"), F.min("k").alias("k")).where("n = 1")
    single = single.groupBy("doc_number").agg(F.collect_list("k").alias("single"))
    counted = joined_runs(runs.select("doc_number", "starts").join(single, "doc_number", "left"), least_words)
    return merged(matches.unionByName(counted))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that occur in several documents, or twice in one."""
    docs = numbered(documents(spark, data_dir).select("doc_id", "text"))
    names = stored(docs.select("doc_number", "doc_id"), "document-numbers")
    return repeated_passages(docs).join(names, "doc_number").select(
        "doc_id", F.col("first").alias("first_word"), F.col("last").alias("end_word"))
