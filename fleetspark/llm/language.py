"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, most frequent
first.  A text's own list is laid beside each profile, and every n-gram adds
how many places it is out of place, or the length of the profile if it isn't
there.  The language with the least distance wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.tables import documents

UNKNOWN = "und"
PROFILE_SIZE = 400
# Different labelled texts read for a language's profile: about so many, drawn by hash.
FIT_TEXTS = 4000
CODE_BITS = 21


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def text_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of 1 to 3 letters of a whole text and their counts, most frequent first.

    Anything but letters separates words; a word's edges count as letters of
    their own.  Equal counts stand in the order of the n-grams' numbers.
    """
    codes = letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = ((codes[:-1] + 1) << CODE_BITS) | codes[1:]
    triples = ((codes[:-2] + 1) << (2 * CODE_BITS)) | (codes[1:-1] << CODE_BITS) | codes[2:]
    grams, counts = np.unique(np.concatenate([codes[codes > 0], pairs, triples]), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return grams[order], counts[order]


def _gram_counts(batches):
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            parts = [text_grams(text) for text in texts]
            grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def fit_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, fit_texts: int = FIT_TEXTS) -> dict[str, np.ndarray]:
    """Profiles by language from ``labelled`` (text, lang), rows without either left out.

    About ``fit_texts`` different texts a language are read, or all if it has
    no more, drawn by a hash of the text.  Each counts once, so copies neither
    outweigh the others nor crowd a language out.  Only ``size`` n-grams a
    language come to the driver.
    """
    known = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rows = known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()
    if not rows:
        return {}
    share = F.element_at(F.create_map(*[x for r in rows for x in (F.lit(r["lang"]), F.lit(fit_texts / r["count"]))]), F.col("lang"))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    counts = drawn.mapInPandas(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= size).toPandas()
    return {lang: part.sort_values("place")["gram"].to_numpy() for lang, part in top.groupby("lang")}


def identify(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """A struct of lang_pred and score for every whole text.

    The score is 1 for a text that lies like the profile and 0 for one that
    shares no n-gram with it.  Null texts, texts without a letter and any text
    when there is no profile give ``und`` and 0.  Equal distances go to the
    language that comes first by name.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[x] for x in names])) if names else np.zeros(0, np.int64)
    places = np.full((len(names), len(grams)), size, np.int64)
    for k, name in enumerate(names):
        places[k, np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for value in texts:
            own = text_grams(value)[0][:size] if value else grams[:0]
            if not len(own) or not names:
                found.append((UNKNOWN, 0.0))
                continue
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            there = places[:, at]
            off = np.where((grams[at] == own) & (there < size), np.abs(there - np.arange(len(own))), size).sum(axis=1)
            best = int(off.argmin())
            found.append((names[best], 1.0 - off[best] / (size * len(own))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return nearest(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from profiles of three quarters of the labelled ones.

    The documents held out, a quarter by a checksum of the identifier, show how
    well it does on texts that it hasn't seen.
    """
    docs = documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    profiles = fit_profiles(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", identify(F.col("text"), profiles).alias("found")) \
        .select("doc_id", "held_out", "found.*")
