"""Confidence intervals for the mean of each measure column.

* ``ci_t``: Student t interval from one aggregation (count, mean, sample
  std); the t quantile is evaluated on the aggregated rows.
* ``bootstrap_means``: Poisson bootstrap over counted cells. How often a
  resample draws the ``w`` values of a cell follows a Poisson law of mean
  ``w``, so one draw stands for all of them. Each task emits ``B`` partial
  sums per column, and the work doesn't grow with the rows.
* percentile, basic and bias-corrected intervals interpolate in the sorted
  replicate means (``B`` values per column, a bounded array).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horae.functions.special import norm_cdf, norm_ppf, t_ppf
from horae.operators.cells import counted_cells
from horae.operators.profiling import MEASURES, column_summaries
from horae.session import checkpoint_dir

DEFAULT_LEVEL = 0.95
DEFAULT_REPLICATES = 1000
METHODS = ("percentile", "basic", "bc")


CI_T_SCHEMA = "column string, level double, n bigint, mean double, lower double, upper double"


def ci_t(df: DataFrame, columns=MEASURES, level: float = DEFAULT_LEVEL) -> DataFrame:
    """mean -/+ t(1 - alpha, n - 1) * s / sqrt(n); NULL bounds below two values.

    One aggregation gives count, mean and sample std per column; the t
    quantile is evaluated on those summary rows (one per column).
    """
    alpha = (1.0 - level) / 2.0
    out = []
    for r in column_summaries(df, columns).select("column", "n", "mean", "std").collect():
        lower = upper = None
        if r.n is not None and r.n >= 2 and r.std is not None:
            margin = float(t_ppf(1.0 - alpha, r.n - 1)) * r.std / math.sqrt(r.n)
            lower, upper = r.mean - margin, r.mean + margin
        out.append((r.column, float(level), int(r.n), r.mean, lower, upper))
    return df.sparkSession.createDataFrame(out, CI_T_SCHEMA)


# Cells of a column: each is about a thousandth of the spread wide, or of the distance from the middle.
BOOTSTRAP_CELLS = 8192
# Draws made at a time (8 bytes each).
DRAWS = 2_000_000


def _replicate_sums(replicates: int, seed: int):
    """For the cells of a task, the weighted sums of each column's replicates."""

    def run(batches):
        from pyspark import TaskContext

        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for column, cells in batch.groupby("column"):
                w, x = cells["w"].to_numpy(), cells["xm"].to_numpy()
                step, sums, weights = max(1, DRAWS // len(cells)), [], []
                for start in range(0, replicates, step):
                    drawn = rng.poisson(w, (min(step, replicates - start), len(w)))
                    # An infinite value that isn't drawn adds nothing.
                    sums.append(np.where(drawn > 0, drawn * x, 0.0).sum(axis=1) if np.isinf(x).any() else drawn @ x)
                    weights.append(drawn.sum(axis=1))
                yield pd.DataFrame({"column": column, "replicate": np.arange(1, replicates + 1), "wx": np.concatenate(sums), "w": np.concatenate(weights)})

    return run


def bootstrap_means(df: DataFrame, columns=MEASURES, replicates: int = DEFAULT_REPLICATES, seed: int = 20250101) -> DataFrame:
    """Replicate means per column: column, replicate, mean.

    Draws come from a generator seeded by (seed, partition) over sorted cells, so that a
    recomputed task draws the same. Replicates whose total weight is zero are dropped.
    """
    cells = counted_cells(df, columns, BOOTSTRAP_CELLS)
    tasks = df.sparkSession.sparkContext.defaultParallelism
    dealt = cells.select("column", "cell", "w", "xm").repartition(tasks, "cell").sortWithinPartitions("column", "cell")
    partial = dealt.mapInPandas(_replicate_sums(replicates, seed), "column string, replicate bigint, wx double, w bigint")
    combined = partial.groupBy("column", "replicate").agg(F.sum("wx").alias("wx"), F.sum("w").alias("w"))
    return combined.where(F.col("w") > 0).select("column", "replicate", (F.col("wx") / F.col("w")).alias("mean"))


def _quantile(sorted_means, p):
    """Linear interpolation at position p * (B - 1) in a sorted array."""
    size = F.size(sorted_means)
    pos = p * (size - 1)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a = F.element_at(sorted_means, lo + 1)
    b = F.element_at(sorted_means, hi + 1)
    return a + (pos - lo) * (b - a)


def bootstrap_intervals(
    df: DataFrame,
    columns=MEASURES,
    level: float = DEFAULT_LEVEL,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 20250101,
) -> DataFrame:
    """All three bootstrap intervals per column from one set of replicates.

    Columns: column, n, mean, std, skewness, kurtosis, and lower/upper for
    the percentile, basic and bias-corrected (bc) methods. The B replicate
    means of a column form one sorted array (bounded by B); the
    bias-correction terms are computed from each column's share of
    replicates below the mean.
    """
    checkpoint_dir(df.sparkSession)
    alpha = (1.0 - level) / 2.0
    za, zb = norm_ppf(alpha), norm_ppf(1.0 - alpha)
    summary = column_summaries(df, columns)
    reps = bootstrap_means(df, columns, replicates, seed)
    per_col = reps.groupBy("column").agg(F.sort_array(F.collect_list("mean")).alias("_means"))
    below = F.size(F.filter("_means", lambda v: v < F.col("mean")))
    j = per_col.join(summary, "column").withColumn("_below", below).checkpoint()
    positions = {}
    for r in j.select("column", "_below", F.size("_means").alias("_b")).collect():
        b = r["_b"]
        share = min(max(r["_below"] / b, 1.0 / (2.0 * b)), 1.0 - 1.0 / (2.0 * b))
        z0 = norm_ppf(share)
        positions[r["column"]] = (float(norm_cdf(2 * z0 + za)), float(norm_cdf(2 * z0 + zb)))

    def per_column(index):
        expr = F.lit(None).cast("double")
        for c, pos in positions.items():
            expr = F.when(F.col("column") == c, F.lit(pos[index])).otherwise(expr)
        return expr

    q_lo = _quantile(F.col("_means"), F.lit(alpha))
    q_hi = _quantile(F.col("_means"), F.lit(1.0 - alpha))
    return j.select(
        "column", "n", "mean", "std", "skewness", "kurtosis",
        q_lo.alias("percentile_lower"), q_hi.alias("percentile_upper"),
        (2 * F.col("mean") - q_hi).alias("basic_lower"), (2 * F.col("mean") - q_lo).alias("basic_upper"),
        _quantile(F.col("_means"), per_column(0)).alias("bc_lower"),
        _quantile(F.col("_means"), per_column(1)).alias("bc_upper"),
    )


def _pick(intervals: DataFrame, method_col) -> DataFrame:
    lower = F.when(method_col == "percentile", F.col("percentile_lower")).when(method_col == "basic", F.col("basic_lower")).otherwise(F.col("bc_lower"))
    upper = F.when(method_col == "percentile", F.col("percentile_upper")).when(method_col == "basic", F.col("basic_upper")).otherwise(F.col("bc_upper"))
    return intervals.select("column", method_col.alias("method"), lower.alias("lower"), upper.alias("upper"))


def ci_bootstrap(df: DataFrame, method: str, columns=MEASURES, level=DEFAULT_LEVEL, replicates=DEFAULT_REPLICATES, seed=20250101) -> DataFrame:
    """One bootstrap interval per column: method percentile, basic or bc (bca accepted as bc)."""
    method = normalize_method(method)
    iv = bootstrap_intervals(df, columns, level, replicates, seed)
    return iv.select("column", F.col(f"{method}_lower").alias("lower"), F.col(f"{method}_upper").alias("upper"))


def normalize_method(method: str) -> str:
    if method == "bca":
        return "bc"
    if method not in METHODS:
        raise ValueError(f"unknown bootstrap method {method!r}; choose percentile, basic or bc")
    return method


def ci_bootstrap_auto(
    df: DataFrame,
    columns=MEASURES,
    level=DEFAULT_LEVEL,
    replicates: int = 10000,
    method: str | None = None,
    seed=20250101,
    literal_kurtosis: bool = False,
) -> DataFrame:
    """Bootstrap interval whose method follows the column's shape unless given.

    With k = excess kurtosis + 3: percentile when |skew| < 0.5 and
    |k - 3| < 1, else basic when |skew| < 1 and |k - 3| < 2, else bc.
    ``literal_kurtosis`` takes the excess kurtosis itself as k, a variant
    that sends normal data to bc.
    """
    if method is not None:
        method = normalize_method(method)
    iv = bootstrap_intervals(df, columns, level, replicates, seed)
    if method is not None:
        return _pick(iv, F.lit(method))
    skew = F.abs(F.col("skewness"))
    k3 = F.abs(F.col("kurtosis") - 3) if literal_kurtosis else F.abs(F.col("kurtosis"))
    chosen = F.when((skew < 0.5) & (k3 < 1), F.lit("percentile")).when((skew < 1) & (k3 < 2), F.lit("basic")).otherwise(F.lit("bc"))
    return _pick(iv, chosen)


def ci_by_shape(df: DataFrame, columns=MEASURES, level=DEFAULT_LEVEL, replicates=DEFAULT_REPLICATES, seed=20250101) -> DataFrame:
    """t interval when |skewness| < 0.5 and |excess kurtosis| < 1, else percentile bootstrap."""
    t = ci_t(df, columns, level).select("column", F.col("lower").alias("t_lower"), F.col("upper").alias("t_upper"))
    iv = bootstrap_intervals(df, columns, level, replicates, seed).join(F.broadcast(t), "column")
    normal = (F.abs(F.col("skewness")) < 0.5) & (F.abs(F.col("kurtosis")) < 1)
    return iv.select(
        "column",
        F.when(normal, F.lit("t")).otherwise(F.lit("percentile")).alias("method"),
        F.when(normal, F.col("t_lower")).otherwise(F.col("percentile_lower")).alias("lower"),
        F.when(normal, F.col("t_upper")).otherwise(F.col("percentile_upper")).alias("upper"),
    )
