"""Scoring texts with a word-pair model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the
pair was seen, how often the word was, and an equal share for every word.  How
much each counts depends on how often the word before was seen: contexts fall
into buckets by frequency, and expectation-maximisation learns the weights of
each bucket on held-out texts, with every such text's own counts taken out.

The corpus is cut into blocks of some million words.  A block asks for each of
its distinct words and pairs once, whatever their frequency; the questions are
dealt out by hash, summed over all blocks and answered to each.  So no task
holds the whole vocabulary, and frequent words cost no more than rare ones.
Each block lies once in a file of its own in the shared folder, and only its
name and the counts go through shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import documents, open_folder, stored
from fleetspark.llm.words import mix, split_words
from fleetspark.session import scratch_path

BLOCK_WORDS = 2_000_000
#: Every so many-th training text, by hash, is held out to learn the weights.
HELD_OUT = 10
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x0E0D)
#: What is known of a text, as bits.
TRAINING, TUNING, NO_ID = 1, 2, 4
BUCKETS = 40
STEPS = 8  # of a logarithm to base 2, in which held-out estimates are tallied
NEVER = -(10**6)
#: Tokens that are scored at once.
SLICE = 1 << 18

#: Names the row of figures about the whole corpus, among those of blocks.
CORPUS = ""


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next, as the high ones are much alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.ravel()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def packed_size(data: bytes) -> int:
    return int.from_bytes(data[:8], "little")


def unpack(data: bytes, kind) -> np.ndarray:
    size, width = packed_size(data), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and each key's place among them, in half the memory of numpy's ``unique``."""
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    return ranked[first], place


def _rows(batch: pa.RecordBatch):
    """The rows one at a time, as each is large."""
    for k in range(len(batch)):
        yield from batch.slice(k, 1).to_pandas().itertuples()


def token_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write blocks of whole texts to ``folder``, a URI that all executors reach; return their names.

    A block has each text's identifier, role and length, then all tokens as
    places in the vocabulary.  ``docs`` has doc_id, training, tuning and text.
    Every attempt of a task writes files of its own, and only those of attempts
    that succeeded are named.
    """
    def cut(batches):
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        task, count, held = TaskContext.get(), 0, []

        def write() -> pa.RecordBatch:
            ids, flags, lengths, hashes = (np.concatenate([x[k] for x in held]) for k in range(4))
            vocabulary, tokens = distinct_keys(hashes)
            block = pa.RecordBatch.from_pydict({name: [pack(x)] for name, x in {
                "doc_ids": ids, "flags": flags, "lengths": lengths, "vocabulary": vocabulary, "tokens": tokens}.items()})
            name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}-{count}.arrow"
            with files.open_output_stream(f"{base}/{name}") as out, pa.ipc.new_file(out, block.schema) as writer:
                writer.write_batch(block)
            return pa.RecordBatch.from_pydict({"block": [name]})

        for batch in batches:
            flags = sum(bit * np.asarray(column).astype(np.uint8) for bit, column in (
                (TRAINING, batch["training"]), (TUNING, batch["tuning"]), (NO_ID, batch["doc_id"].is_null())))
            ids = np.asarray(batch["doc_id"].fill_null(0))
            for part in split_words(batch["text"]):
                rows = slice(part.first, part.first + len(part.bounds) - 1)
                # One end token after the words of each text.
                held.append((ids[rows], flags[rows].astype(np.uint8), np.diff(part.bounds) + 1,
                             np.insert(part.hashes, part.bounds[1:], END)))
                if sum(len(x[3]) for x in held) >= BLOCK_WORDS:
                    yield write()
                    count, held = count + 1, []
        if held:
            yield write()

    return stored(docs.select(F.col("doc_id").cast("long"), "training", "tuning", "text").mapInArrow(cut, "block string"),
                  "token-blocks")


@dataclass
class Block:
    """The tokens of a block, their pairs, and which text each is in."""

    doc_ids: np.ndarray
    flags: np.ndarray
    text_of: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray
    before: np.ndarray  # the place in the vocabulary of the word before
    pairs: np.ndarray
    pair_of: np.ndarray

    @classmethod
    def read(cls, folder: str, name: str) -> Block:
        files, base = open_folder(folder)
        with files.open_input_file(f"{base}/{name}") as file:
            row = next(_rows(pa.ipc.open_file(file).get_batch(0)))
        lengths, tokens = unpack(row.lengths, np.int64), unpack(row.tokens, np.int32)
        vocabulary = unpack(row.vocabulary, np.uint64)
        before = np.roll(tokens, 1)
        before[np.cumsum(lengths) - lengths] = np.searchsorted(vocabulary, END)
        place, pair_of = distinct_keys(before.astype(np.int64) * len(vocabulary) + tokens)
        pairs = mix(vocabulary[place // len(vocabulary)] * np.uint64(3) ^ mix(vocabulary[place % len(vocabulary)]))
        return cls(unpack(row.doc_ids, np.int64), unpack(row.flags, np.uint8), np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                   vocabulary, tokens, before, pairs, pair_of)


def _dealt(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of one shard together, sorted, and where each shard starts."""
    shard = (keys >> np.uint64(33)) % np.uint64(shards)
    order = np.lexsort((keys, shard))
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def count_ngrams(blocks: DataFrame, folder: str, shards: int) -> DataFrame:
    """For every block and shard the corpus counts of the block's words and pairs, in the block's order.

    The row of CORPUS has a shard's number of distinct words and of words.
    """
    def ask(batches):
        for batch in batches:
            for name in batch["block"].to_pylist():
                own = Block.read(folder, name)
                training = (own.flags & TRAINING > 0)[own.text_of]
                columns = []
                for keys, place in ((own.vocabulary, own.tokens), (own.pairs, own.pair_of)):
                    seen = np.bincount(place[training], minlength=len(keys)).astype(np.int32)
                    order, starts = _dealt(keys, shards)
                    cut = list(zip(starts[:-1], starts[1:], strict=True))
                    columns += [[pack(x[order[a:b]]) for a, b in cut] for x in (keys, seen)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(shards)), pa.array([name] * shards), *map(pa.array, columns)],
                    ["shard", "block", "words", "word_counts", "pairs", "pair_counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        found = {"block": [*asked["block"], CORPUS], "shard": [asked["shard"].iloc[0]] * (len(asked) + 1)}
        for keys, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
            distinct, place = distinct_keys(np.concatenate([unpack(x, np.uint64) for x in asked[keys]]))
            seen = np.concatenate([unpack(x, np.int32) for x in asked[counts]])
            totals = np.bincount(place, seen, len(distinct)).astype(np.int64)
            parts = np.split(totals[place], np.cumsum([packed_size(x) for x in asked[keys]])[:-1])
            if keys == "words":
                stats = np.array([(totals > 0).sum(), totals.sum()], np.int64)
            found[keys] = [*map(pack, parts), stats.tobytes() if keys == "words" else b""]
        return pd.DataFrame(found)

    asked = blocks.repartition(shards).mapInArrow(
        ask, "shard long, block string, words binary, word_counts binary, pairs binary, pair_counts binary")
    return asked.groupBy("shard").applyInPandas(answer, "block string, shard long, words binary, pairs binary")


def corpus_counts(answers: DataFrame, folder: str) -> DataFrame:
    """For every block the corpus counts of its words and pairs, in the order of the block's own.

    The row of CORPUS has the corpus's number of distinct words and of words.
    """
    def join(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        if key[0] == CORPUS:
            corpus = np.sum([np.frombuffer(x, np.int64) for x in parts["words"]], axis=0)
            return pd.DataFrame({"block": [CORPUS], "word_totals": [corpus.tobytes()], "pair_totals": [b""]})
        block, parts = Block.read(folder, key[0]), parts.sort_values("shard")
        totals = []
        for keys, column in ((block.vocabulary, "words"), (block.pairs, "pairs")):
            ordered = np.zeros(len(keys), np.int64)
            ordered[_dealt(keys, len(parts))[0]] = np.concatenate([unpack(x, np.int64) for x in parts[column]])
            totals.append(pack(ordered))
        return pd.DataFrame({"block": [key[0]], "word_totals": [totals[0]], "pair_totals": [totals[1]]})

    return answers.groupBy("block").applyInPandas(join, "block string, word_totals binary, pair_totals binary")


def _bucket(counts: np.ndarray) -> np.ndarray:
    """Contexts never seen are bucket 0; the others go by the power of two of their count."""
    return np.minimum(np.frexp(counts.astype(float))[1], BUCKETS - 1)


def held_out_tally(counted: DataFrame, folder: str, words: int) -> pd.DataFrame:
    """How many held-out tokens have which estimates, each without their own text's counts.

    Estimates are tallied in steps of a logarithm, so the size of the tally
    doesn't grow with the corpus.
    """
    def tally(batches):
        for batch in batches:
            for row in _rows(batch):
                own = Block.read(folder, row.block)
                chosen = (own.flags[own.text_of] & TUNING) > 0
                text, n = own.text_of[chosen], int(chosen.sum())

                def without_own(place, totals):
                    _, where, repeats = np.unique(text * np.int64(len(totals)) + place, return_inverse=True, return_counts=True)
                    return totals[place] - repeats[where]

                word_totals = unpack(row.word_totals, np.int64)
                word = without_own(own.tokens[chosen], word_totals)
                context = without_own(own.before[chosen], word_totals)
                pair = without_own(own.pair_of[chosen], unpack(row.pair_totals, np.int64))
                with np.errstate(divide="ignore", invalid="ignore"):
                    logs = [np.where(a > 0, np.round(np.log2(a / b) * STEPS), NEVER) for a, b in
                            ((pair, context), (word, np.full(n, words)))]
                yield pd.DataFrame({"bucket": _bucket(context), "pair": logs[0], "word": logs[1]}).astype(np.int32) \
                    .value_counts().reset_index(name="n")

    def as_arrow(batches):
        for frame in tally(batches):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    return (counted.mapInArrow(as_arrow, "bucket int, pair int, word int, n long")
            .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())


def learn_weights(tally: pd.DataFrame, distinct: int, rounds: int = 60) -> np.ndarray:
    """The weights of pair, word and equal share for every bucket, by expectation-maximisation."""
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    weights[0] = [0.0, 0.9, 0.1]  # a context never seen has no pairs
    estimates = np.stack([np.where(tally[x] > NEVER, np.exp2(tally[x] / STEPS), 0.0) for x in ("pair", "word")]
                         + [np.full(len(tally), 1 / (distinct + 1))], axis=1)
    bucket, n = tally["bucket"].to_numpy(int), tally["n"].to_numpy(float)
    for _ in range(rounds):
        parts = weights[bucket] * estimates
        parts *= (n / parts.sum(axis=1))[:, None]
        # The prior of one token keeps every weight of a bucket with little data above zero.
        learnt = np.stack([np.bincount(bucket, parts[:, k], BUCKETS) for k in range(3)], axis=1) + weights
        weights = learnt / learnt.sum(axis=1, keepdims=True)
    return weights


SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame, held_out: int = HELD_OUT) -> DataFrame:
    """Scores of every text, one row per row of ``docs``.

    ``docs`` has doc_id (which may repeat or be null), training (whether counts
    may come from the text) and text.  n_tokens and n_known count the words and
    the end of the text; base_score is the add-one word model, score the
    interpolated one, both as log10 probabilities.  Null and empty texts have
    the end token only.  An empty table gives an empty result; without training
    texts every token has an equal share.
    """
    spark = docs.sparkSession
    shards, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), scratch_path(spark, "tokens")
    tuning = F.col("training") & (F.pmod(F.xxhash64("doc_id"), F.lit(held_out)) == 0)
    blocks = token_blocks(docs.withColumn("tuning", tuning), folder)
    counted = stored(corpus_counts(count_ngrams(blocks, folder, shards), folder), "corpus-counts")
    corpus = counted.where(F.col("block") == CORPUS).select("word_totals").first()
    distinct, words = map(int, np.frombuffer(corpus[0], np.int64)) if corpus else (0, 0)
    counted = counted.where(F.col("block") != CORPUS)
    weights = learn_weights(held_out_tally(counted, folder, max(words, 1)), distinct)

    def score(batches):
        for batch in batches:
            for row in _rows(batch):
                own = Block.read(folder, row.block)
                word_totals, pair_totals = unpack(row.word_totals, np.int64), unpack(row.pair_totals, np.int64)
                known, base, total = np.zeros((3, len(own.doc_ids)))
                for start in range(0, len(own.tokens), SLICE):
                    part = slice(start, start + SLICE)
                    word, context = word_totals[own.tokens[part]], word_totals[own.before[part]]
                    mixed = weights[_bucket(context)]
                    chance = (mixed[:, 0] * pair_totals[own.pair_of[part]] / np.maximum(context, 1)
                              + mixed[:, 1] * word / max(words, 1) + mixed[:, 2] / (distinct + 1))
                    for sums, x in ((known, word > 0), (base, np.log10((word + 1) / (words + distinct + 1))),
                                    (total, np.log10(chance))):
                        sums += np.bincount(own.text_of[part], x, len(sums))
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "doc_id": pd.Series(own.doc_ids, dtype="Int64").mask(own.flags & NO_ID > 0),
                    "n_tokens": np.bincount(own.text_of, minlength=len(own.doc_ids)),
                    "n_known": known.astype(np.int64), "train_tokens": words, "base_score": base, "score": total}),
                    preserve_index=False)

    return counted.mapInArrow(score, SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of the corpus.

    A seventh of the documents, by a checksum of the identifier, is never
    learnt from and shows how well the model predicts.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(documents(spark, data_dir).select("doc_id", (~held_out).alias("training"), "text"))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
