"""Exact deduplication with keyed streaming state on disk.

Arriving texts are known by the SHA-256 of their bytes.  A stream keeps, per
digest and without expiry, how many texts had it and which one stays: the
largest identifier and where its row lies.  The state lives in an embedded
store on the executors' disks and is saved with the stream's checkpoint, so a
stream that is started again on the same folder goes on where it stopped.
Where a digest was hit more than once, the full bytes are compared with those
of the text that stays, and texts that only share the digest part ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import documents, fits_broadcast, stored
from fleetspark.session import checkpoint_root, scratch_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise each of many small stores sets some MB of disk aside.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

EXACT_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def arrivals(docs: DataFrame, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """Digest and locator of every row of ``docs``, which must be read straight from files."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(digest(text).alias("digest"), F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row")).alias("at"))


def update_state(landing: DataFrame, landing_dir: str, state_dir: str) -> DataFrame:
    """Feed all files of ``landing_dir`` not seen before to the keyed state; return the state.

    The state has one row per digest: digest, keep (the locator with the
    largest doc_id) and hits.
    """
    spark = landing.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        groups = (spark.readStream.schema(landing.schema).parquet(landing_dir)
                  .groupBy("digest").agg(F.max("at").alias("keep"), F.count(F.lit(1)).alias("hits")))
        (groups.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", state_dir).start().awaitTermination())
        state = spark.read.format("statestore").load(state_dir)
        held = [f"value.`{c}`" for c in state.schema["value"].dataType.names]
        return stored(state.selectExpr("key.digest AS digest", f"{held[0]} AS keep", f"{held[1]} AS hits"), "digests")
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _same_row(a: Column, b: Column) -> Column:
    return (a["file"] == b["file"]) & (a["row"] == b["row"])


def exact_groups(docs: DataFrame, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per row of ``docs``: digest, at, keep and group_size.

    ``docs`` has doc_id and text and must be read straight from files, since a
    row is located by its file and position.  ``keep`` locates the row that
    stays of each group of equal texts: that with the largest doc_id, of equal
    ids the last by file and position, a null id last of all.  Null and empty
    texts are equal.  Other columns play no part.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    landing_dir = scratch_path(spark, "arrivals")
    arrivals(docs, digest).write.parquet(landing_dir)
    landing = spark.read.parquet(landing_dir)
    if landing.isEmpty():
        return landing.select("digest", "at", F.col("at").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    state = update_state(landing, landing_dir, scratch_path(spark, "digest-state"))
    repeated = stored(state.where("hits > 1"), "repeated")
    if fits_broadcast(repeated, 250):
        repeated = F.broadcast(repeated)
    # Texts whose digest was hit again, next to the text that stays.
    texts = docs.select(digest(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"),
                        F.coalesce("text", F.lit("")).alias("text"), F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row")).alias("at")).join(repeated, "digest")
    first = texts.where(_same_row(F.col("at"), F.col("keep"))).select("digest", F.col("text").alias("kept_text"))
    other = stored(texts.join(first, "digest").where("text != kept_text").select("digest", "at", "text"), "collisions")
    if other.isEmpty():
        return landing.join(state, "digest").select("digest", "at", "keep", F.col("hits").alias("group_size"))
    # A digest shared by different texts: group those rows by the text itself.
    split = other.groupBy("digest", "text").agg(F.max("at").alias("keep"), F.count(F.lit(1)).alias("group_size"))
    apart = other.join(split, ["digest", "text"]).select("digest", "at", "keep", "group_size")
    gone = other.groupBy("digest").agg(F.count(F.lit(1)).alias("gone"))
    rest = (landing.join(other.select("at"), "at", "left_anti").join(state, "digest").join(gone, "digest", "left")
            .select("digest", "at", "keep", (F.col("hits") - F.coalesce("gone", F.lit(0))).alias("group_size")))
    return rest.unionByName(apart)


def deduplicated(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (read straight from files) that stay, one of each group of equal texts."""
    keep = exact_groups(docs).where(_same_row(F.col("at"), F.col("keep"))).select("at.file", "at.row")
    located = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"),
                          F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return located.join(keep, ["file", "row"], "left_semi").select("document.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text, and how many there are."""
    groups = exact_groups(documents(spark, data_dir))
    return groups.select(
        F.col("at.doc_id").alias("doc_id"), F.col("keep.doc_id").alias("keep_id"), "group_size",
        _same_row(F.col("at"), F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256"))
