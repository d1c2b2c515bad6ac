"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes what the one before kept and is written out before the next
begins, so a run can be followed, and gone on with, stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.exact_dedup import deduplicated
from fleetspark.llm.language import UNKNOWN, fit_profiles, identify
from fleetspark.llm.mixing import mix_sources, word_count
from fleetspark.llm.near_duplicates import without_near_duplicates
from fleetspark.llm.pieces import default_model, encode_documents
from fleetspark.llm.tables import documents
from fleetspark.session import scratch_path


#: Texts in a script that no profile knows score about 0, even with a stray name in another script.  Texts in a known
#: language scored 0.45 and more when held out, and the oddest single words tried 0.11.
LEAST_SCORE = 0.1


def _row(docs: DataFrame):
    """The whole row as one column, so that no added column can clash with its own."""
    return F.struct(*[f"`{c}`" for c in docs.columns]).alias("document")


def in_a_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in any language that the labelled ones teach; those without a letter go.

    Texts in a script that no profile knows go too.  In a known script, a text
    counts as being in the nearest language.  Without a labelled document there
    is nothing to tell languages by, and all documents with a letter stay.
    """
    profiles = fit_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(F.col("text"), profiles)
    return docs.select(_row(docs), found.alias("found")) \
        .where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= LEAST_SCORE)).select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return deduplicated(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by sharing 80% of their five-word shingles."""
    return without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a 5 : 2 : 1 mix of their sources takes them."""
    sized = docs.select(_row(docs), "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized).where("copies > 0").select(
        F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("document")).select("document.*")


def in_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the numbers of their pieces."""
    return encode_documents(docs, default_model())


STAGES = [
    ("language", in_a_known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mix", mixed),
    ("pieces", in_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
