"""Exact grouped medians that stay bounded per task under heavy skew.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's buffer, which breaks when one hour holds a large share of all rows.
Here each median is found by rank selection in bounded slices:

1. One partial aggregation gives count, minimum and maximum per group, and
   the target ranks ``floor((n-1)/2)`` and ``floor(n/2)``.
2. Where some group has more than ``max_slice`` values, all ranges are first cut
   coarsely, so that only values near the medians are sorted later. While a
   target's value range still holds more than ``max_slice`` values, the range is cut into ``buckets`` equal-width buckets and counted with a
   partial aggregation (at most ``buckets`` rows per target leave the map
   side). The bucket that holds the target rank becomes the new range; its
   exact minimum and maximum are kept, so the range still holds exactly the
   values of that bucket. Each round removes at least one value from a
   range, so the loop ends; on smooth data one or two rounds suffice.
3. Ranges with at most ``max_slice`` values are sorted by a window that is
   partitioned by the range, and the value at the target rank is taken.

Only per-group summaries (a few rows per group) are written between rounds.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horae.session import broadcast_if_small, checkpoint_dir

DEFAULT_MAX_SLICE = 1_000_000
DEFAULT_BUCKETS = 4096
COARSE_BUCKETS = 64


def _join_on_keys(long: DataFrame, small: DataFrame, on, small_rows: int) -> DataFrame:
    """Inner join of the value rows with a small per-group table, NULL keys matching.

    The small side's key columns are renamed first so the join never
    depends on column lineage (both sides derive from the same rows).
    """
    renamed = small.select(*[F.col(c).alias(f"_key_{c}") if c in on else F.col(c) for c in small.columns])
    side = broadcast_if_small(renamed, small_rows)
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in on])
    joined = long.join(side, cond, "inner")
    return joined.drop(*[f"_key_{c}" for c in on])


def long_values(df: DataFrame, keys, values) -> DataFrame:
    """One row per (keys, measure index, non-NULL value), NaN dropped as missing."""
    pairs = F.array(*[
        F.struct(F.lit(i).alias("_m"), F.nanvl(F.col(v).cast("double"), F.lit(None).cast("double")).alias("_x"))
        for i, v in enumerate(values)
    ])
    return df.select(*keys, F.inline(pairs)).where(F.col("_x").isNotNull())


def group_summaries(long: DataFrame, keys) -> DataFrame:
    """Count, sum, minimum and maximum per (keys, measure) in one partial aggregation."""
    return long.groupBy(*keys, "_m").agg(
        F.count("_x").alias("n"),
        F.sum("_x").alias("total"),
        F.min("_x").alias("lo"),
        F.max("_x").alias("hi"),
    )


def _initial_targets(summaries: DataFrame, keys) -> DataFrame:
    ranks = F.array(
        F.struct(F.lit(0).alias("t"), F.floor((F.col("n") - 1) / 2).cast("bigint").alias("k")),
        F.struct(F.lit(1).alias("t"), F.floor(F.col("n") / 2).cast("bigint").alias("k")),
    )
    return summaries.where(F.col("n") > 0).select(
        *keys, "_m", F.inline(ranks), "lo", "hi", F.col("n").alias("cnt")
    )


def _refine(long: DataFrame, big: DataFrame, keys, buckets: int, big_rows: int) -> DataFrame:
    """One bucket round for the targets in ``big``; returns their narrowed ranges.

    Targets that share a range (the two middle ranks usually do) are
    counted once: the values of each (group, measure, range) are bucketed by
    one partial aggregation, and every target rank then picks its bucket
    from the same counts.
    """
    on = list(keys) + ["_m"]
    ranges = big.groupBy(*on, "lo", "hi").agg(F.collect_list(F.struct("t", "k")).alias("ranks"))
    rows = _join_on_keys(long, ranges.drop("ranks"), on, big_rows)
    rows = rows.where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
    # Halving both sides keeps the width finite for values near the double limits;
    # infinite values have a bucket of their own at either end.
    most = F.lit(sys.float_info.max)
    lo, hi = F.greatest("lo", -most) / 2, F.least("hi", most) / 2
    inner = F.least(F.lit(buckets - 1), F.floor((F.col("_x") / 2 - lo) / F.nullif(hi - lo, F.lit(0.0)) * buckets))
    bucket = F.when(F.col("_x") > most, buckets).when(F.col("_x") < -most, -1).otherwise(F.coalesce(inner, F.lit(0))).cast("int")
    counts = rows.groupBy(*on, "lo", "hi", bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("_x").alias("blo"), F.max("_x").alias("bhi")
    )
    w = Window.partitionBy(*on, "lo", "hi").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("c").over(w))
    with_ranks = _join_on_keys(counts, ranges, on + ["lo", "hi"], big_rows)
    picked = with_ranks.select(*on, "c", "blo", "bhi", "_cum", F.inline("ranks"))
    hit = picked.where((F.col("_cum") - F.col("c") <= F.col("k")) & (F.col("k") < F.col("_cum")))
    return hit.select(
        *on, "t", (F.col("k") - (F.col("_cum") - F.col("c"))).alias("k"),
        F.col("blo").alias("lo"), F.col("bhi").alias("hi"), F.col("c").alias("cnt"),
    )


def _select_ranks(long: DataFrame, targets: DataFrame, keys, target_rows: int) -> DataFrame:
    """Values at the target ranks for ranges small enough to sort."""
    on = list(keys) + ["_m"]
    ranges = targets.groupBy(*on, "lo", "hi").agg(F.collect_list(F.struct("t", "k")).alias("ranks"))
    rows = _join_on_keys(long, ranges, on, target_rows)
    rows = rows.where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
    w = Window.partitionBy(*on, "lo", "hi").orderBy("_x")
    rows = rows.withColumn("_r", F.row_number().over(w) - 1)
    picked = rows.where(F.exists("ranks", lambda s: s["k"] == F.col("_r")))
    return picked.select(
        *on, F.inline(F.filter("ranks", lambda s: s["k"] == F.col("_r"))), F.col("_x").alias("v")
    ).select(*on, "t", "v")


def exact_medians(
    df: DataFrame,
    keys,
    values,
    max_slice: int = DEFAULT_MAX_SLICE,
    buckets: int = DEFAULT_BUCKETS,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Exact interpolated median of each column in ``values`` per ``keys`` group.

    Returns ``keys`` plus ``median_<value>`` columns; a group with no
    non-NULL value of a column gets NULL. NULL keys form their own group.
    ``summaries`` may pass in ``group_summaries`` already computed (and
    materialized) by the caller to save a pass.
    """
    keys = list(keys)
    values = list(values)
    checkpoint_dir(df.sparkSession)
    long = long_values(df, keys, values)
    if summaries is None:
        summaries = group_summaries(long, keys).checkpoint()
    largest, groups = summaries.agg(F.max("n"), F.count(F.lit(1))).first()
    target_rows = 2 * (groups or 0)
    targets = _initial_targets(summaries, keys)

    if largest is not None and largest > max_slice:
        targets = targets.checkpoint()
        done_parts = []
        is_open, cuts = F.col("lo") < F.col("hi"), min(buckets, COARSE_BUCKETS)
        while True:
            open_ = targets.where(is_open)
            if open_.isEmpty():
                break
            done_parts.append(targets.where(~is_open))
            targets = _refine(long, open_, keys, cuts, target_rows).checkpoint()
            is_open, cuts = (F.col("cnt") > max_slice) & (F.col("lo") < F.col("hi")), buckets
        targets = reduce(DataFrame.unionByName, done_parts + [targets])

    constant = targets.where(F.col("lo") == F.col("hi")).select(*keys, "_m", "t", F.col("lo").alias("v"))
    spread = targets.where(F.col("lo") < F.col("hi"))
    picked = _select_ranks(long, spread, keys, target_rows).unionByName(constant)
    # Interpolate as Spark's and SQL's median do: lower + 0.5 * (upper - lower).
    pair = picked.groupBy(*keys, "_m").agg(F.min_by("v", "t").alias("_lo"), F.max_by("v", "t").alias("_hi"))
    medians = pair.select(*keys, "_m", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.col("_lo") + F.lit(0.5) * (F.col("_hi") - F.col("_lo"))).alias("median"))
    out = medians.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_m") == i, F.col("median"))).alias(f"median_{v}") for i, v in enumerate(values)
    ])
    return out
