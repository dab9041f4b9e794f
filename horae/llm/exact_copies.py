"""Exact deduplication as a stream with lasting state.

Documents arrive in any number of calls. For each distinct text, the stream's state
keeps the SHA-256 digest (its key), the largest ``doc_id``, the number of rows and
the file that holds the text of that ``doc_id``. The state lies on disk (RocksDB),
with its changes in the shared folder, and never expires. Only digests and ids go
through the stream; rows with equal digests are combined before they are shuffled,
so that a text with any number of copies is no burden to a single task.

Texts that share a digest are compared in full. Should two of them differ, each
gets a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.llm.common import keep_chosen, sent_if_small, text_digest, text_or_empty
from horae.session import scratch_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def add_documents(docs: DataFrame, folder: str, digest: Column | None = None) -> None:
    """Store ``doc_id`` and ``text`` of ``docs`` under ``folder`` and take them into the state kept there."""
    spark = docs.sparkSession
    digest = text_digest() if digest is None else digest
    rows = docs.select(F.col("doc_id").cast("long"), digest.alias("digest"), text_or_empty().alias("text"))
    rows.write.mode("append").option("compression", "zstd").parquet(f"{folder}/texts")
    own = spark.newSession()  # its settings leave those of the caller alone
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Reserved log space of some MB for each of many partitions would exceed the state itself.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arrived = own.readStream.schema("doc_id long, digest binary").parquet(f"{folder}/texts").withColumn("file", F.col("_metadata.file_path"))
    groups = arrived.groupBy("digest").agg(F.max("doc_id"), F.count("*"), F.max_by("file", "doc_id"))
    stream = groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{folder}/state")
    stream.trigger(availableNow=True).start().awaitTermination()


def read_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``digest``, ``keep_id``, ``group_size`` and ``file`` of each digest in the state."""
    state = spark.read.format("statestore").load(f"{folder}/state")
    return state.select("key.digest", F.col("value.max").alias("keep_id"), F.col("value.count").alias("group_size"), F.col("value.valueWithExtremumOrdering").alias("file"))


def copies_of(spark: SparkSession, folder: str) -> DataFrame:
    """What became of all documents added to ``folder``, one row for each.

    ``doc_id``, ``digest``, ``keep_id`` (``doc_id`` of the row that stays),
    ``group_size`` and ``kept``. Of equal texts, the row with the largest ``doc_id``
    stays (NULL is the smallest); of rows that share it too, any one.
    """
    texts = spark.read.schema("doc_id long, digest binary, text string").parquet(f"{folder}/texts")
    groups = read_groups(spark, folder).where("group_size > 1").select("digest", "keep_id", "group_size")
    hits = texts.join(sent_if_small(groups.select("digest")), "digest", "left_semi")
    unlike = hits.groupBy("digest").agg((F.min("text") != F.max("text")).alias("unlike")).where("unlike").select("digest")
    rows = texts.groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    if not unlike.isEmpty():
        # A digest shared by different texts: the text itself tells these apart.
        apart = texts.join(unlike, "digest", "left_semi")
        full = F.concat("digest", F.col("text").cast("binary"))
        own = apart.groupBy(full.alias("digest")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        groups = groups.join(unlike, "digest", "left_anti").unionByName(own.where("group_size > 1"))
        rows = rows.join(unlike, "digest", "left_anti").unionByName(apart.groupBy(full.alias("digest"), "doc_id").agg(F.count("*").alias("n")))
    each = rows.join(groups, "digest", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    alone = F.col("group_size").isNull()
    return each.select(
        "doc_id",
        F.substring("digest", 1, 32).alias("digest"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        ((alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))) & (F.col("copy") == 1)).alias("kept"),
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """:func:`copies_of` for ``docs`` alone, over a new folder in the session's checkpoint folder."""
    folder = scratch_path(docs.sparkSession, "copies")
    add_documents(docs, folder)
    return copies_of(docs.sparkSession, folder)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: that with the largest ``doc_id``.

    NULL texts count as empty, and so as copies of each other. All columns stay.
    """
    found = find_copies(docs).where("group_size > 1 and doc_id <=> keep_id")
    chosen = found.groupBy("digest", "keep_id").agg(F.count("*").alias("copies")).withColumn("stays", F.lit(True))
    return keep_chosen(docs, text_digest(), chosen)
