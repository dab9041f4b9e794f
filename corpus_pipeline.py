"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the folder
of the other tables. Its result is written as Parquet and read back for the next one.
All stages but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horae.llm import queries
from horae.llm.decontamination import drop_contaminated
from horae.llm.exact_copies import drop_copies
from horae.llm.near_copies import drop_near
from horae.llm.packing import pack_documents
from horae.llm.toxicity import drop_toxic, train_toxicity
from horae.plans.tables import read_table
from horae.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, by a model learned from the labelled ones."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return drop_near(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences."""
    return pack_documents(docs, queries.word_vocabulary(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. The stages' results stay in the checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
