"""Column profiles: range, histogram, moments, densities.

Every profile treats each measure column separately over its non-NULL
values (NaN read as NULL). Global figures come from one partial aggregation
over the wide table, so a column never becomes a single hot group; only
the per-column summary rows (a few per column) leave the map side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("column1", "column2")

# Kernel terms beyond this many bandwidths are below 1e-14 and are skipped.
KERNEL_REACH = 8.0


def _x(c: str):
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def _unpivot(row_df: DataFrame, columns, fields) -> DataFrame:
    """Turn one wide summary row into one row per column: column, <fields>."""
    structs = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in columns
    ]
    return row_df.select(F.inline(F.array(*structs)))


def column_summaries(df: DataFrame, columns=MEASURES) -> DataFrame:
    """n, min, max, mean, sample std, skewness and excess kurtosis per column, one pass."""
    aggs = []
    for c in columns:
        x = _x(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.min(x).alias(f"{c}__lo"),
            F.max(x).alias(f"{c}__hi"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.skewness(x).alias(f"{c}__skewness"),
            F.kurtosis(x).alias(f"{c}__kurtosis"),
        ]
    return _unpivot(df.agg(*aggs), columns, ("n", "lo", "hi", "mean", "std", "skewness", "kurtosis"))


def column_range(df: DataFrame, columns=MEASURES) -> DataFrame:
    s = column_summaries(df, columns)
    return s.select("column", F.col("lo").alias("min_value"), F.col("hi").alias("max_value"))


def moments(df: DataFrame, columns=MEASURES) -> DataFrame:
    """n, mean, sample std, population skewness and excess kurtosis.

    Spark's ``skewness`` and ``kurtosis`` are the population forms m3/m2^1.5
    and m4/m2^2 - 3; std is NULL below two values, the shape figures when
    there are fewer than two values or no spread.
    """
    s = column_summaries(df, columns)
    few = F.col("n") < 2
    return s.select(
        "column",
        F.col("n").cast("bigint").alias("n"),
        "mean",
        F.when(~few, F.col("std")).alias("std"),
        F.when(~few, F.col("skewness")).alias("skewness"),
        F.when(~few, F.col("kurtosis")).alias("kurtosis"),
    )


def long_values(df: DataFrame, columns=MEASURES) -> DataFrame:
    """One row per (column name, non-NULL value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _x(c).alias("x")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("x").isNotNull())


def _bin_frame(summaries: DataFrame, bins: int) -> DataFrame:
    """Edges of each column's equal-width bins: lo, hi widened by 0.5 when equal."""
    same = F.col("lo") == F.col("hi")
    lo = F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo"))
    hi = F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi"))
    return summaries.where(F.col("n") > 0).select("column", "n", lo.alias("lo"), hi.alias("hi"))


def _edge(i, lo="lo", hi="hi", bins=10):
    """Edge i: lo + i * ((hi - lo) / bins), the last edge being hi exactly."""
    return F.when(i >= bins, F.col(hi)).otherwise(F.col(lo) + i * ((F.col(hi) - F.col(lo)) / F.lit(float(bins))))


def histogram(df: DataFrame, columns=MEASURES, bins: int = 10) -> DataFrame:
    """Equal-width histogram per column over [min, max], empty bins included.

    Bins are [e(i), e(i+1)), the last one closed. The bin index starts from
    the scaled position and is corrected by one against the exact edges, so
    values on an edge land where the edge comparison puts them.
    """
    frame = _bin_frame(column_summaries(df, columns), bins)
    values = long_values(df, columns)
    joined = values.join(F.broadcast(frame), "column")
    guess = F.floor((F.col("x") - F.col("lo")) * (F.lit(float(bins)) / (F.col("hi") - F.col("lo")))).cast("int")
    b0 = F.greatest(F.lit(0), F.least(F.lit(bins - 1), guess))
    joined = joined.withColumn("_b", b0)
    joined = joined.withColumn("_b", F.when(F.col("x") < _edge(F.col("_b"), bins=bins), F.col("_b") - 1).otherwise(F.col("_b")))
    joined = joined.withColumn(
        "_b",
        F.when((F.col("_b") < bins - 1) & (F.col("x") >= _edge(F.col("_b") + 1, bins=bins)), F.col("_b") + 1).otherwise(F.col("_b")),
    )
    counts = joined.groupBy("column", "_b").agg(F.count(F.lit(1)).alias("count"))
    grid = frame.select("column", "n", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, (grid["column"] == counts["column"]) & (grid["bin"] == counts["_b"]), "left")
    return out.select(
        grid["column"],
        F.col("bin").cast("bigint").alias("bin"),
        _edge(F.col("bin"), bins=bins).alias("bin_lo"),
        _edge(F.col("bin") + 1, bins=bins).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("n"),
    )


def histogram_percent(df: DataFrame, columns=MEASURES, bins: int = 10) -> DataFrame:
    h = histogram(df, columns, bins)
    return h.select(
        "column", "bin", "bin_lo", "bin_hi",
        ((F.col("bin_lo") + F.col("bin_hi")) / 2).alias("center"),
        "count",
        (F.lit(100.0) * F.col("count") / F.col("n")).alias("percent"),
    )


def density_vs_laplace(df: DataFrame, column: str = "column2", bins: int = 50, loc: float = 80.0, scale: float = 20.0) -> DataFrame:
    """Density histogram of one column beside the Laplace(loc, scale) density at bin centres."""
    h = histogram(df, (column,), bins)
    center = (F.col("bin_lo") + F.col("bin_hi")) / 2
    return h.select(
        "bin", "bin_lo", "bin_hi", center.alias("center"), "count",
        (F.col("count") / (F.col("n") * (F.col("bin_hi") - F.col("bin_lo")))).alias("density"),
        (F.exp(-F.abs(center - F.lit(loc)) / F.lit(scale)) / F.lit(2.0 * scale)).alias("laplace_pdf"),
    )


def histogram_kde(df: DataFrame, columns=MEASURES, points: int = 200, bins: int = 50, fine_bins: int = 20000) -> DataFrame:
    """Gaussian kernel density of each column on a ``points`` grid over [min, max].

    Bandwidth s * n^(-1/5) with s the sample standard deviation. Values are
    first reduced to ``fine_bins`` equal-width cells (count and mean per
    cell, a partial aggregation), and the density sums the kernel over the
    cells at their means: the reduction error is of order (cell/bandwidth)^2,
    far inside a 1e-3 relative tolerance, and the cost no longer grows with
    the row count. Each cell only reaches the grid points within
    ``KERNEL_REACH`` bandwidths, so no cell is paired with the whole grid. ``count_scale`` puts the curve on the count axis of a
    ``bins``-bin histogram. A column of equal values has no density (NULL).
    """
    s = column_summaries(df, columns).where(F.col("n") > 0)
    frame = s.select(
        "column", "n", "lo", "hi",
        F.nullif(F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2)), F.lit(0.0)).alias("h"),
    )
    values = long_values(df, columns).join(F.broadcast(frame), "column")
    width = F.col("hi") - F.col("lo")
    cell = F.when(width > 0, F.least(F.lit(fine_bins - 1), F.floor((F.col("x") - F.col("lo")) / width * fine_bins))).otherwise(F.lit(0))
    cells = values.groupBy("column", cell.cast("int").alias("_c")).agg(
        F.count(F.lit(1)).alias("w"), F.avg("x").alias("xm")
    )
    cells = cells.join(F.broadcast(frame), "column")
    step = F.nullif(F.col("hi") - F.col("lo"), F.lit(0.0)) / F.lit(float(points - 1))
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("xm") - reach - F.col("lo")) / step)).cast("int")
    last = F.least(F.lit(points - 1), F.floor((F.col("xm") + reach - F.col("lo")) / step)).cast("int")
    near = cells.where(first <= last).select(
        "column", "w", "xm", "lo", "hi", "h", F.explode(F.sequence(first, last)).alias("point")
    )
    gx = F.col("lo") + F.col("point") * ((F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    z = (gx - F.col("xm")) / F.col("h")
    sums = near.groupBy("column", "point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("_k"))
    grid = frame.select("column", "n", "lo", "hi", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    dens = grid.join(sums, ["column", "point"], "left")
    density = F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return dens.select(
        "column",
        F.col("point").cast("bigint").alias("point"),
        gx.alias("x"),
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("count_scale"),
    )
