"""Corpus scoring of hypotheses against references: BLEU, ROUGE, centroid cosine.

Every example is scored on its own, so all per-example work is map-side
and nothing is shuffled but the examples' own dedup: tokens come from a JVM
regex, and the counting (n-gram clipping, unigram overlap, a bit-parallel
longest common subsequence) runs in small linear-time helpers inside
pandas UDFs over Arrow batches. Corpus figures are global sums of the
per-example statistics.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from horae.functions.chars import non_space_class

MAX_ORDER = 4


# ------------------------------------------------------------- examples

def usable_examples(examples: DataFrame) -> DataFrame:
    """One row per example_id with a hypothesis and at least one non-NULL reference.

    Rows repeating an example_id are copies, so any one of them is kept.
    ``refs`` keeps its order and repeats but loses NULL elements.
    """
    ex = examples.dropDuplicates(["example_id"])
    refs = F.filter("refs", lambda r: r.isNotNull())
    return ex.select("example_id", "hypothesis", refs.alias("refs")).where(
        F.col("hypothesis").isNotNull() & (F.size("refs") > 0)
    )


def space_tokens(c: Column) -> Column:
    """Maximal runs of non-white-space characters; case and punctuation kept."""
    return F.regexp_extract_all(c, F.lit(non_space_class() + "+"), 0)


def word_tokens(c: Column) -> Column:
    """Lower-cased maximal runs of ASCII letters and digits."""
    return F.regexp_extract_all(F.lower(c), F.lit("[a-z0-9]+"), 0)


BLEU_STATS_TYPE = StructType(
    [StructField("c", LongType()), StructField("r", LongType())]
    + [StructField(f"num_{n}", LongType()) for n in range(1, MAX_ORDER + 1)]
    + [StructField(f"den_{n}", LongType()) for n in range(1, MAX_ORDER + 1)]
)


def _ngram_counts(tokens, n):
    return Counter(tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1))


def example_bleu_counts(hyp, refs):
    """c, closest reference length r, clipped matches num_n and max(1, hyp n-grams) den_n."""
    hyp = list(hyp)
    refs = [list(r) for r in refs]
    c = len(hyp)
    r = min((abs(len(ref) - c), len(ref)) for ref in refs)[1]
    nums, dens = [], []
    for n in range(1, MAX_ORDER + 1):
        counts = _ngram_counts(hyp, n)
        best = Counter()
        for ref in refs:
            for gram, k in _ngram_counts(ref, n).items():
                if k > best[gram]:
                    best[gram] = k
        nums.append(sum(min(k, best[g]) for g, k in counts.items()))
        dens.append(max(1, c - n + 1))
    return [c, r] + nums + dens


@F.pandas_udf(BLEU_STATS_TYPE)
def bleu_counts(hyps: pd.Series, refs: pd.Series) -> pd.DataFrame:
    rows = [example_bleu_counts(h, rs) for h, rs in zip(hyps, refs)]
    return pd.DataFrame(rows, columns=[f.name for f in BLEU_STATS_TYPE.fields])


def bleu_statistics(examples: DataFrame) -> DataFrame:
    """Per example: num_1..4 (clipped matches), den_1..4, hyp_len c, closest ref length r.

    Tokens come from a JVM regex; the n-gram counting is a linear-time
    Counter pass per example inside a pandas UDF (examples are independent,
    so nothing is shuffled).
    """
    ex = usable_examples(examples).select(
        "example_id",
        space_tokens(F.col("hypothesis")).alias("h"),
        F.transform("refs", lambda r: space_tokens(r)).alias("rs"),
    )
    return ex.select("example_id", bleu_counts("h", "rs").alias("s")).select("example_id", "s.*")


COUNTS = ("c", "r", *(f"{kind}_{n}" for kind in ("num", "den") for n in range(1, MAX_ORDER + 1)))


def corpus_scores(sums: DataFrame, *keys: str) -> DataFrame:
    """Corpus BLEU-4 and its parts for each row of summed ``COUNTS``, with the 0.1 smoothing of empty matches."""
    p = {
        n: F.when(F.col(f"num_{n}") == 0, F.lit(0.1) / F.col(f"den_{n}")).otherwise(F.col(f"num_{n}") / F.col(f"den_{n}"))
        for n in range(1, MAX_ORDER + 1)
    }
    c = F.coalesce(F.col("c"), F.lit(0)).cast("double")
    r = F.coalesce(F.col("r"), F.lit(0)).cast("double")
    bp = F.when(c > r, F.lit(1.0)).when(c == 0, F.lit(0.0)).otherwise(F.exp(1 - r / c))
    geo = F.exp(sum(F.log(p[n]) for n in range(1, MAX_ORDER + 1)) / MAX_ORDER)
    bleu = F.when(F.coalesce(F.col("num_1"), F.lit(0)) == 0, F.lit(0.0)).otherwise(bp * geo)
    return sums.select(
        *keys,
        bleu.alias("bleu"),
        *[p[n].alias(f"p{n}") for n in range(1, MAX_ORDER + 1)],
        bp.alias("brevity_penalty"),
        c.cast("bigint").alias("hyp_length"),
        r.cast("bigint").alias("ref_length"),
    )


def bleu_corpus(examples: DataFrame) -> DataFrame:
    """Corpus BLEU-4 with the 0.1 smoothing of empty matches; one row."""
    return corpus_scores(bleu_statistics(examples).agg(*[F.sum(name).alias(name) for name in COUNTS]))


def _resampled_counts(replicates: int, seed: int):
    """The counts of a task's examples summed for each resample, and unweighted as resample 0."""

    def run(batches):
        from pyspark import TaskContext

        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums, examples = np.zeros((replicates + 1, len(COUNTS))), 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                counts = batch.iloc[start : start + 1000].to_numpy(dtype=float)
                sums[0] += counts.sum(axis=0)
                sums[1:] += rng.poisson(1.0, (replicates, len(counts))) @ counts
                examples += len(counts)
        yield pd.DataFrame(sums, columns=list(COUNTS)).assign(replicate=np.arange(replicates + 1), examples=examples)

    return run


def bleu_interval(examples: DataFrame, level: float = 0.95, replicates: int = 1000, seed: int = 20250101) -> DataFrame:
    """How far corpus BLEU can be trusted: examples, bleu, and lower and upper of its bootstrap interval.

    A resample draws each example as often as a Poisson law of mean 1 says, with all its
    references, and is scored as a corpus. Each task adds up its examples' counts for
    all resamples, so that only ``replicates`` rows leave it. Without examples, all scores are 0.
    """
    kinds = ", ".join(f"{name} double" for name in COUNTS)
    sums = bleu_statistics(examples).select(*COUNTS).mapInPandas(_resampled_counts(replicates, seed), f"{kinds}, replicate bigint, examples bigint")
    sums = sums.groupBy("replicate").agg(*[F.sum(name).alias(name) for name in (*COUNTS, "examples")])
    # A resample may draw nothing.
    scores = corpus_scores(sums.withColumns({f"den_{n}": F.greatest(f"den_{n}", F.lit(1.0)) for n in range(1, MAX_ORDER + 1)}), "replicate", "examples")
    drawn = F.when(F.col("replicate") > 0, F.col("bleu"))
    bounds = F.percentile(drawn, F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    found = scores.agg(F.max("examples").alias("examples"), F.max(F.when(F.col("replicate") == 0, F.col("bleu"))).alias("bleu"), bounds.alias("bounds"))
    zero = lambda value: F.coalesce(value, F.lit(0.0))
    return found.select(F.coalesce("examples", F.lit(0)).alias("examples"), zero(F.col("bleu")).alias("bleu"), zero(F.col("bounds")[0]).alias("lower"), zero(F.col("bounds")[1]).alias("upper"))


def bleu_by_example(examples: DataFrame) -> DataFrame:
    """Sentence BLEU-4 per example with length-scaled smoothing of empty matches.

    The j-th order with no match gets (ln c / (5 * 2^j)) / den when c > 1;
    the score is 0 when no unigram matches or a precision stays 0.
    """
    s = bleu_statistics(examples)
    c = F.col("c").cast("double")
    zero_rank = {}
    running = F.lit(0)
    for n in range(1, MAX_ORDER + 1):
        running = running + F.when(F.col(f"num_{n}") == 0, 1).otherwise(0)
        zero_rank[n] = running
    p = {}
    for n in range(1, MAX_ORDER + 1):
        smoothed = F.when(c > 1, (F.log(c) / (5 * F.pow(F.lit(2.0), zero_rank[n]))) / F.col(f"den_{n}")).otherwise(F.lit(0.0))
        p[n] = F.when(F.col(f"num_{n}") == 0, smoothed).otherwise(F.col(f"num_{n}") / F.col(f"den_{n}"))
    r = F.col("r").cast("double")
    bp = F.when(c > r, F.lit(1.0)).when(c == 0, F.lit(0.0)).otherwise(F.exp(1 - r / c))
    any_zero = sum((F.when(p[n] <= 0, 1).otherwise(0) for n in range(1, MAX_ORDER + 1)), F.lit(0)) > 0
    safe_log = sum(F.log(F.when(p[n] > 0, p[n]).otherwise(F.lit(1.0))) for n in range(1, MAX_ORDER + 1))
    bleu = F.when((F.col("num_1") == 0) | any_zero, F.lit(0.0)).otherwise(bp * F.exp(safe_log / MAX_ORDER))
    return s.select("example_id", bleu.alias("bleu"))


def _f1_value(overlap: int, hyp_len: int, ref_len: int) -> float:
    if hyp_len == 0 or ref_len == 0 or overlap == 0:
        return 0.0
    p, q = overlap / hyp_len, overlap / ref_len
    return 2 * p * q / (p + q)


@F.pandas_udf(DoubleType())
def mean_unigram_f1(hyps: pd.Series, refs: pd.Series) -> pd.Series:
    out = []
    for h, rs in zip(hyps, refs):
        h = list(h)
        hc = Counter(h)
        scores = []
        for r in rs:
            r = list(r)
            rc = Counter(r)
            overlap = sum(min(k, rc[g]) for g, k in hc.items())
            scores.append(_f1_value(overlap, len(h), len(r)))
        out.append(sum(scores) / len(scores) if scores else math.nan)
    return pd.Series(out, dtype=float)


def rouge1(examples: DataFrame) -> DataFrame:
    """Unigram-overlap F1 per reference, averaged over the example's references."""
    ex = usable_examples(examples).select(
        "example_id",
        word_tokens(F.col("hypothesis")).alias("h"),
        F.transform("refs", lambda r: word_tokens(r)).alias("rs"),
    )
    return ex.select("example_id", mean_unigram_f1(F.col("h"), F.col("rs")).alias("rouge1"))


def lcs_length(a, b) -> int:
    """Length of the longest common subsequence, bit-parallel over ``a``.

    Each position of ``a`` is one bit; one pass over ``b`` updates the bit
    vector with an addition and a few logic operations (Hyyro's form of the
    Allison-Dix recurrence), so a pair costs O(len(a) * len(b) / word size).
    """
    if not a or not b:
        return 0
    masks = {}
    for i, tok in enumerate(a):
        masks[tok] = masks.get(tok, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for tok in b:
        u = v & masks.get(tok, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(DoubleType())
def mean_lcs_f1(hyps: pd.Series, refs: pd.Series) -> pd.Series:
    out = []
    for h, rs in zip(hyps, refs):
        h = list(h) if h is not None else []
        scores = []
        for r in rs:
            r = list(r) if r is not None else []
            scores.append(_f1_value(lcs_length(h, r), len(h), len(r)))
        out.append(sum(scores) / len(scores) if scores else math.nan)
    return pd.Series(out, dtype=float)


def rouge_l(examples: DataFrame) -> DataFrame:
    """Longest-common-subsequence F1 per reference, averaged over references."""
    ex = usable_examples(examples).select(
        "example_id",
        word_tokens(F.col("hypothesis")).alias("h"),
        F.transform("refs", lambda r: word_tokens(r)).alias("rs"),
    )
    return ex.select("example_id", mean_lcs_f1(F.col("h"), F.col("rs")).alias("rouge_l"))


def centroid_cosine(vectors: DataFrame) -> DataFrame:
    """Cosine of each hypothesis vector with the mean of its non-NULL reference vectors.

    One shuffle by example_id gathers an example's few vectors; the mean,
    dot product and norms are array expressions in double precision.
    """
    v = vectors.dropDuplicates(["example_id", "role", "ref_no"]).select(
        "example_id", "role", F.transform("vec", lambda x: x.cast("double")).alias("vec")
    )
    grouped = v.groupBy("example_id").agg(
        F.first(F.when(F.col("role") == "hypothesis", F.col("vec")), ignorenulls=True).alias("h"),
        F.collect_list(F.when((F.col("role") == "reference") & F.col("vec").isNotNull(), F.col("vec"))).alias("rs"),
    )
    k = F.size("rs")
    total = F.aggregate(
        F.slice("rs", 2, F.greatest(k - 1, F.lit(1))),
        F.element_at("rs", 1),
        lambda acc, r: F.zip_with(acc, r, lambda a, b: a + b),
    )
    centroid = F.when(k > 0, F.transform(total, lambda x: x / k))
    dot = F.aggregate(F.zip_with("h", "_c", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    norm_h = F.sqrt(F.aggregate(F.transform("h", lambda a: a * a), F.lit(0.0), lambda a, b: a + b))
    norm_c = F.sqrt(F.aggregate(F.transform("_c", lambda a: a * a), F.lit(0.0), lambda a, b: a + b))
    g = grouped.withColumn("_c", F.when(k > 1, centroid).when(k == 1, F.element_at("rs", 1)))
    cos = F.when(F.col("h").isNotNull() & F.col("_c").isNotNull() & (norm_h > 0) & (norm_c > 0), dot / (norm_h * norm_c))
    return g.select("example_id", cos.alias("cosine"))


def combined_score(per_metric: dict, weights: DataFrame) -> DataFrame:
    """Corpus mean of each metric's non-NULL scores, its weight, and the weighted sum.

    ``per_metric`` maps a metric name to a DataFrame with a ``score`` column;
    metrics in ``weights`` without scores get a NULL mean and add nothing.
    """
    means = None
    for name, df in per_metric.items():
        m = df.agg(F.avg("score").alias("mean_score")).select(F.lit(name).alias("metric"), "mean_score")
        means = m if means is None else means.unionByName(m)
    table = weights.select("metric", "weight").join(means, "metric", "left").select("metric", "mean_score", "weight")
    total = table.agg(
        F.sum(F.when(F.col("mean_score").isNotNull(), F.col("weight") * F.col("mean_score"))).alias("mean_score")
    ).select(F.lit("combined").alias("metric"), F.coalesce("mean_score", F.lit(0.0)).alias("mean_score"), F.lit(None).cast("double").alias("weight"))
    return table.unionByName(total)
