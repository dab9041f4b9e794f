"""Queries that apply the corpus operations to the tables of a folder.

Each takes ``(spark, tables_dir)`` and returns one row for each row of its table
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.llm import archives, decontamination, exact_copies, licenses, near_copies, packing, personal_data, quality, secret_scan, token_files, toxicity, vector_codes
from horae.llm.tokens import read_vocabulary
from horae.plans.tables import read_table
from horae.session import scratch_path

SEQUENCE_TOKENS = 4096


def word_vocabulary() -> str:
    """The word vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def joined_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda x: x["label"]))), ",")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses each document names or quotes, and where it names them.

    ``score`` says how sure the strongest wording makes it: m / (m + 1) for m
    mandatory words, 0 without any.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found, every = licenses.scan_licenses(docs), F.col("licenses.matches")
    named = F.filter(every, lambda x: x["phrase"])
    places = F.transform(named, lambda x: x["first_word"])
    most = F.coalesce(F.array_max(F.transform(every, lambda x: x["mandatory"])), F.lit(0))
    return found.select(
        "doc_id",
        "licenses.n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined_labels(named).alias("base_labels"),
        joined_labels(every).alias("labels"),
        (most / (most + 1.0)).cast("double").alias("score"),
        every.alias("matches"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that repeat a benchmark item: one row for each document and item."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontamination.find_passages(docs, benchmark).drop("text_hash")


def coded_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the token files written from all documents, and their checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), word_vocabulary(), path)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays: that with the largest ``doc_id``."""
    found = exact_copies.find_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is labelled toxic, with its toxic passages.

    ``held_out`` marks the documents whose labels the model hasn't seen.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    judged = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    return judged.select(
        "doc_id",
        toxicity.is_held_out(F.col("doc_id")).alias("held_out"),
        "found.score",
        (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "found.passages",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into training sequences: one row for each piece of a document."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_vocabulary(), SEQUENCE_TOKENS)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents that each belongs to, and its number of links."""
    return near_copies.join_near(read_table(spark, tables_dir, "documents"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learned from heuristics and no labels; ``kept`` from one half up."""
    docs = read_table(spark, tables_dir, "documents")
    judged = docs.select("doc_id", quality.quality(F.col("text"), quality.train_quality(docs)).alias("score"))
    return judged.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each page stands in the archives written from all pages: in full, or as a revisit of an equal one."""
    path = scratch_path(spark, "archives")
    archives.write_archives(read_table(spark, tables_dir, "pages"), path)
    found = archives.resolved_heads(archives.read_archives(spark, path))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: ``spans`` lists all as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), personal_data.train_tagger(docs)).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("found.base", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("found.base")), 256).alias("base_sha256"), joined(F.col("found.every")).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: ``spans`` lists all as kind:start:end."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("secrets", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as 16 codebook indexes, with the squared error that this leaves."""
    return vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
