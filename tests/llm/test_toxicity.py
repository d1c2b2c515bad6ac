"""Toxicity scores on texts held out from learning, and the features that they rest on."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest

from fleetspark.llm.toxicity import document_toxicity, fit_weights, text_features, toxicity
from pyspark.sql import functions as F

# Words made up for the test: the first ones stand for insults.
BAD = ["grubnik", "wofflehead", "snarzle"]


def prose(rnd, n):
    return [f"w{rnd.randrange(500)}" for _ in range(n)]


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    rnd, docs, labels = random.Random(3), [], []
    for k in range(3000):
        words, toxic = prose(rnd, rnd.choice([3, 40, 200])), int(k % 8 == 0)
        for _ in range(3 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(BAD).upper() + rnd.choice(["", ",", "!"]))
        docs.append((k, " ".join(words), 0.5))
        labels.append((k, toxic))
    docs += [(5000, None, 0.5), (5001, "", 0.5), (None, "no id", 0.5), (5002, " ".join(prose(rnd, 60_000)), 0.5)]
    labels += [(7, 0), (8, None), (9999, 1), (None, 1)]
    root = str(tmp_path_factory.mktemp("toxic"))
    spark.createDataFrame(docs, "doc_id long, text string, score double").repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return {r["doc_id"]: r for r in document_toxicity(spark, root).collect()}


def test_held_out_texts_are_told_apart(scores):
    assert len(scores) == 3004
    held_out = [scores[k] for k in range(3000) if zlib.crc32(str(k).encode()) % 4 == 2]
    assert all(r["held_out"] for r in held_out)
    toxic = [r["predicted"] for r in held_out if r["doc_id"] % 8 == 0]
    clean = [r["predicted"] for r in held_out if r["doc_id"] % 8]
    assert sum(toxic) > 0.95 * len(toxic) and sum(clean) < 0.02 * len(clean)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in scores.values())


def test_odd_texts_are_clean(scores):
    """Null and empty texts, and a very long one, whose many n-grams don't add up to toxicity."""
    assert scores[5000]["score"] == scores[5001]["score"]
    assert not any(scores[k]["predicted"] for k in (5000, 5001, 5002, None))


def test_features_are_words_pairs_and_skipped_pairs():
    found = [set(f.tolist()) for text in ("a b", "A  b", "b a", "a x b", "") for *_, f in text_features(pa.array([text]))]
    assert found[0] == found[1] and len(found[0]) == 3
    assert len(found[0] & found[2]) == 2  # the pair has an order
    assert len(found[0] & found[3]) == 2  # and a pair with a gap is another one
    assert found[4] == set()


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, label int, drawn long")
    weights = fit_weights(none, 2)
    texts = spark.createDataFrame([("a b",), (None,)], "text string")
    assert weights == {} and [r[0] for r in texts.select(toxicity(F.col("text"), weights)).collect()] == [0.5, 0.5]
