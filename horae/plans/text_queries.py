"""Text-evaluation queries over eval_examples, eval_vectors and metric_weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.operators import text_metrics as T
from horae.plans.tables import read_table


def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "eval_examples")


def bleu_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus BLEU-4 of all hypotheses."""
    return T.bleu_corpus(_examples(spark, tables_dir))


def bleu_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus BLEU-4 with its 95% bootstrap interval over the examples (1,000 resamples)."""
    return T.bleu_interval(_examples(spark, tables_dir))


def bleu_by_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence BLEU-4 of each hypothesis."""
    return T.bleu_by_example(_examples(spark, tables_dir))


def rouge1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram-overlap F1 of each hypothesis, averaged over its references."""
    return T.rouge1(_examples(spark, tables_dir))


def rouge_l(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest-common-subsequence F1 of each hypothesis, averaged over its references."""
    return T.rouge_l(_examples(spark, tables_dir))


def centroid_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of each hypothesis embedding with its references' mean embedding."""
    return T.centroid_cosine(read_table(spark, tables_dir, "eval_vectors"))


def combined_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus means of the text metrics and their weighted sum."""
    ex = _examples(spark, tables_dir)
    per_metric = {
        "bleu": T.bleu_by_example(ex).select(F.col("bleu").alias("score")),
        "rouge1": T.rouge1(ex).select(F.col("rouge1").alias("score")),
        "rouge_l": T.rouge_l(ex).select(F.col("rouge_l").alias("score")),
        "centroid_cosine": T.centroid_cosine(read_table(spark, tables_dir, "eval_vectors")).select(
            F.col("cosine").alias("score")
        ),
    }
    return T.combined_score(per_metric, read_table(spark, tables_dir, "metric_weights"))
