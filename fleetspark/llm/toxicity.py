"""Toxicity scores by sparse logistic regression over hashed word n-grams and skip-grams.

A text's features are its words, its pairs of neighbours, and its pairs with
one or two words between them, each as a 64-bit hash and counted once.  The
weights are learned by FTRL-proximal: every feature has a learning rate of its
own, and a feature whose gradients stay small keeps the weight 0.  What is left
is a short table that every task holds.

The labelled texts are dealt into shards that learn side by side, and the
model is the mean of their weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import documents
from fleetspark.llm.words import mix, split_words

#: Labelled texts to learn from: about so many, however large the corpus.
FIT_TEXTS = 32_000
#: Texts of a shard.
SHARD_TEXTS = 4_000
EPOCHS = 5
#: Texts of its shard that a feature must occur in.
LEAST_TEXTS = 4
COUNT_BITS = 22
# Learning rate, its offset, and the strength of the draw towards 0.
ALPHA, BETA, L1 = 1.0, 1.0, 10.0
#: The feature that all texts have.
ALWAYS = np.uint64(0)
PUNCTUATION = """.,;:!?"'()[]{}<>*_~-"""
_GAPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def plain_words(text: Column) -> Column:
    """``text`` with punctuation turned into spaces, null as an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), PUNCTUATION, " " * len(PUNCTUATION))


def text_features(texts: pa.Array):
    """(first text, number of texts, text number of each feature, features) of some whole texts at a time."""
    for words in split_words(texts):
        owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        owners, features = [owner], [words.hashes]
        for gap, factor in enumerate(_GAPS, 1):
            same = owner[gap:] == owner[:-gap]
            owners.append(owner[gap:][same])
            features.append(mix(words.hashes[:-gap][same] * factor + words.hashes[gap:][same]))
        yield words.first, len(words.bounds) - 1, np.concatenate(owners), np.concatenate(features)


def _chance(total):
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learn(texts: list[np.ndarray], labels: np.ndarray, size: int, epochs: int = EPOCHS) -> np.ndarray:
    """FTRL-proximal weights of ``size`` features; every text is an array of the features that it has.

    Feature 0 belongs to all texts and isn't drawn towards 0.
    """
    z, n = np.zeros(size), np.zeros(size)
    l1 = np.full(size, L1)
    l1[0] = 0

    def weights(at):
        over = np.maximum(np.abs(z[at]) - l1[at], 0)
        return -np.sign(z[at]) * over / (BETA + np.sqrt(n[at])) * ALPHA

    for _ in range(epochs):
        for at, label in zip(texts, labels):
            w = weights(at)
            gradient = _chance(w.sum()) - label
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient**2
    return weights(np.arange(size))


def _learn_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("drawn").combine_chunks()
    texts = rows["text"].combine_chunks()
    # Most features occur once or twice; counts by part of the hash rule them out before any is kept.
    counts = np.zeros(1 << COUNT_BITS, np.int32)
    part = lambda features: (features >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
    for *_, found in text_features(texts):
        counts += np.bincount(part(found), minlength=len(counts)).astype(np.int32)
    owners, features = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, owner, found in text_features(texts):
        often = counts[part(found)] >= LEAST_TEXTS
        owner, found = owner[often], found[often]
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        new = np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[:len(owner)]
        owners.append(owner[new] + first)
        features.append(found[new])
    owner = np.concatenate(owners)
    names, place, texts_with = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    common = texts_with >= LEAST_TEXTS
    number = np.cumsum(common)  # from 1 on, as 0 is the feature of all texts
    owner, place = owner[common[place]], number[place[common[place]]]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    own = [np.append(0, place[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    weights = learn(own, np.asarray(rows["label"], float), int(common.sum()) + 1)
    names = np.append(ALWAYS, names[common]).view(np.int64)
    return pa.table({"feature": names[weights != 0], "weight": weights[weights != 0]})


def fit_weights(labelled: DataFrame, shards: int) -> dict[int, float]:
    """Weights by feature, from ``labelled`` (text, label 0 or 1, drawn: a number that orders the rows).

    Every shard's rows are held by one task, so give it a bounded sample and
    enough shards.  Without rows there are no weights.
    """
    rows = labelled.select(plain_words(F.col("text")).alias("text"), F.col("label").cast("double").alias("label"), "drawn",
                           F.pmod(F.col("drawn"), F.lit(shards)).alias("shard"))
    learned = rows.groupBy("shard").applyInArrow(_learn_shard, "feature long, weight double")
    mean = learned.groupBy("feature").agg((F.sum("weight") / shards).alias("weight"))
    return {r["feature"]: r["weight"] for r in mean.collect()}


def toxicity(text: Column, weights: dict[int, float]) -> Column:
    """The chance that a whole text is toxic, from 0 to 1.

    Null and empty texts get the share of toxic texts at large.  Without weights every text gets 0.5.
    """
    weights = {int(ALWAYS): 0.0, **weights}
    names, values = np.array(list(weights), np.int64).view(np.uint64), np.array(list(weights.values()))
    order = np.argsort(names)
    names, values, base = names[order], values[order], weights[int(ALWAYS)]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        totals = np.full(len(texts), base)
        for first, many, owner, features in text_features(texts):
            at = np.minimum(np.searchsorted(names, features), len(names) - 1)
            held = np.flatnonzero(names[at] == features)
            # Each feature counts once a text.
            once = np.unique(owner[held] * len(names) + at[held])
            totals[first:first + many] += np.bincount(once // len(names), values[once % len(names)], many)
        return pa.array(_chance(totals))

    return score(plain_words(text))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3, fit_texts: int = FIT_TEXTS) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones.

    About ``fit_texts`` labelled documents are learned from, drawn by a hash of
    the identifier.  The documents held out, a quarter by a checksum of the
    identifier, show how well it does on texts that it hasn't seen.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col("toxic").isin(0, 1) & ~held_out)
    drawn = F.xxhash64("doc_id")
    known = labels.count()
    share = min(1.0, fit_texts / max(known, 1))
    sample = labels.where(F.pmod(drawn, F.lit(1_000_000)) < share * 1_000_000).select("doc_id", F.col("toxic").alias("label"))
    # At most about fit_texts rows of two numbers.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "text", "label", F.xxhash64("doc_id", "text").alias("drawn"))
    weights = fit_weights(labelled, max(1, round(min(known, fit_texts) / SHARD_TEXTS)))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
