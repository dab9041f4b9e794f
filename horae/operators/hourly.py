"""Hourly statistics of readings and the joins that attach them to rows.

Statistics are one row per hour, so their size is bounded by the time span,
not by the row count. They are built from partial aggregations only (counts,
sums, distinct (hour, label) pairs) plus the skew-safe exact median of
``horae.operators.quantiles``; no hour's rows are gathered into one task.

Joins attach the statistics to every row with left outer equi-joins on a
precomputed hour key (the nearest-hour rule is computed per row instead of
being written as an ``OR`` join, which would plan as a nested loop). The
statistics side is broadcast after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horae.functions.columns import floor_hour, round_hour
from horae.operators.quantiles import DEFAULT_MAX_SLICE, exact_medians, group_summaries, long_values
from horae.session import broadcast_if_small, checkpoint_dir

MEASURES = ("column1", "column2")
STAT_COLUMNS = ("unique_values_count", "mean_column1", "median_column1", "mean_column2", "median_column2")
READING_COLUMNS = ("column1", "column2", "column3", "column4")


def _left_join(left: DataFrame, right: DataFrame, key: str, null_safe: bool) -> DataFrame:
    """Left join on one key column; the right key is renamed to avoid lineage clashes."""
    r = right.withColumnRenamed(key, "_right_key")
    cond = F.col(key).eqNullSafe(F.col("_right_key")) if null_safe else F.col(key) == F.col("_right_key")
    return left.join(r, cond, "left").drop("_right_key")


def with_hour(rows: DataFrame, time: str = "column4", name: str = "hour") -> DataFrame:
    return rows.withColumn(name, floor_hour(time))


def distinct_label_counts(rows: DataFrame, key: str = "hour", label: str = "column3") -> DataFrame:
    """Exact distinct non-NULL labels per key, via distinct (key, label) pairs.

    Both steps are partial aggregations hashed on the pair and then on the
    key, so a hot hour is spread over the label hash before it is counted.
    """
    pairs = rows.select(key, label).distinct()
    return pairs.groupBy(key).agg(F.count(label).alias("unique_values_count"))


def _measure_summaries(rows: DataFrame, key: str, measures) -> DataFrame:
    return group_summaries(long_values(rows, [key], list(measures)), [key])


def _means_from_summaries(summaries: DataFrame, key: str, measures) -> DataFrame:
    return summaries.groupBy(key).agg(*[
        F.max(F.when(F.col("_m") == i, F.col("total") / F.col("n"))).alias(f"mean_{m}")
        for i, m in enumerate(measures)
    ])


def hourly_table(
    rows: DataFrame,
    key: str = "hour",
    label: str = "column3",
    measures=MEASURES,
    null_safe: bool = False,
    row_bound: int | None = None,
    max_slice: int = DEFAULT_MAX_SLICE,
) -> DataFrame:
    """Per-key distinct labels, means and exact medians; columns
    unique_values_count, mean_<m>, median_<m>. ``rows`` must hold the key.

    When every key holds at most ``max_slice`` values (proven by
    ``row_bound``, an upper bound on the rows of any key such as the total row
    count, or else by the per-key value counts), Spark's exact median runs with a bounded buffer
    per group. Otherwise the medians come from the skew-safe rank search,
    which never gathers a hot key's values into one task; the per-key
    summaries that prove the bound also seed that search.
    """
    measures = list(measures)
    checkpoint_dir(rows.sparkSession)
    keyed = rows.select(key, label, *measures)
    counts = distinct_label_counts(keyed, key, label)
    summaries = None
    largest = row_bound
    if largest is None or largest > max_slice:
        summaries = _measure_summaries(keyed, key, measures).checkpoint()
        largest = summaries.agg(F.max("n")).first()[0]
    if largest is None or largest <= max_slice:
        values = keyed.groupBy(key).agg(*[
            agg for m in measures
            for agg in (F.avg(m).alias(f"mean_{m}"), F.median(m).alias(f"median_{m}"))
        ])
    else:
        means = _means_from_summaries(summaries, key, measures)
        medians = exact_medians(keyed, [key], measures, max_slice=max_slice, summaries=summaries)
        values = _left_join(means, medians, key, null_safe)
    ordered = [key, "unique_values_count"] + [f"{kind}_{m}" for m in measures for kind in ("mean", "median")]
    return _left_join(counts, values, key, null_safe).select(*ordered)


def hourly_stats(clean_rows: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Hourly statistics of cleaned rows; rows without a time belong to no hour.

    Measures must already have NaN read as NULL (as the cleaning does).
    """
    rows = with_hour(clean_rows).where(F.col("hour").isNotNull())
    return hourly_table(rows, row_bound=row_bound).select("hour", *STAT_COLUMNS)


def hourly_stats_approx(clean_rows: DataFrame) -> DataFrame:
    """Hourly statistics with approximate distinct counts (1% RSD) and medians
    (rank error 1e-4): bounded sketches per hour, one pass, no rank search."""
    rows = with_hour(clean_rows).where(F.col("hour").isNotNull())
    x1 = F.nanvl(F.col("column1"), F.lit(None).cast("double"))
    x2 = F.nanvl(F.col("column2"), F.lit(None).cast("double"))
    return rows.groupBy("hour").agg(
        F.approx_count_distinct("column3", 0.01).cast("bigint").alias("unique_values_count"),
        F.avg(x1).alias("mean_column1"),
        F.percentile_approx(x1, 0.5, 10000).cast("double").alias("median_column1"),
        F.avg(x2).alias("mean_column2"),
        F.percentile_approx(x2, 0.5, 10000).cast("double").alias("median_column2"),
    )


def hourly_stats_sql(raw_rows: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Per-hour statistics of uncleaned rows under database names, with a
    NULL-time group, sorted by hour with NULL last."""
    rows = with_hour(raw_rows, name="hour_column4")
    stats = hourly_table(rows, key="hour_column4", null_safe=True, row_bound=row_bound)
    return stats.select(
        "hour_column4",
        F.col("unique_values_count").alias("unique_column3_count"),
        "mean_column1", "mean_column2", "median_column1", "median_column2",
    ).orderBy(F.asc_nulls_last("hour_column4"))


def materialized_stats(stats: DataFrame):
    """Checkpoint a statistics table and return it with its exact row count."""
    checkpoint_dir(stats.sparkSession)
    stats = stats.checkpoint()
    return stats, stats.count()


def _stats_struct(stats: DataFrame, key: str, alias: str) -> DataFrame:
    return stats.select(
        F.col("hour").alias(key),
        F.struct(*[F.col(c) for c in ("hour",) + STAT_COLUMNS]).alias(alias),
    )


def _attach(rows: DataFrame, stats: DataFrame, stats_rows: int, base: bool, near: bool) -> DataFrame:
    """Add base_hour, adjusted_hour and the matching statistics structs ``own``/``near``."""
    rows = rows.withColumn("base_hour", floor_hour("column4")).withColumn("adjusted_hour", round_hour("column4"))
    side = broadcast_if_small(stats, stats_rows)
    if near:
        n = _stats_struct(side, "_nh", "near")
        rows = rows.join(n, rows["adjusted_hour"] == n["_nh"], "left").drop("_nh")
    if base:
        o = _stats_struct(side, "_oh", "own")
        rows = rows.join(o, rows["base_hour"] == o["_oh"], "left").drop("_oh")
    return rows


def _flatten(rows: DataFrame, chosen, lead=()) -> DataFrame:
    return rows.select(
        *READING_COLUMNS, *lead,
        *[chosen[c].alias(c) for c in ("hour",) + STAT_COLUMNS],
    )


def join_floor_hour(rows: DataFrame, stats: DataFrame, stats_rows: int) -> DataFrame:
    """Each row gets the statistics of its own hour."""
    r = _attach(rows, stats, stats_rows, base=True, near=False)
    return _flatten(r, F.col("own"))


def join_nearest_hour(rows: DataFrame, stats: DataFrame, stats_rows: int) -> DataFrame:
    """Each row gets the statistics of its nearest hour, NULL when that hour has none."""
    r = _attach(rows, stats, stats_rows, base=False, near=True)
    return _flatten(r, F.col("near"))


def join_nearest_fallback(rows: DataFrame, stats: DataFrame, stats_rows: int) -> DataFrame:
    """Nearest-hour statistics; when they are absent or their column1 mean is
    NULL, the row's own hour is used instead."""
    r = _attach(rows, stats, stats_rows, base=True, near=True)
    chosen = F.when(F.col("near.mean_column1").isNotNull(), F.col("near")).otherwise(F.col("own"))
    return _flatten(r.withColumn("_s", chosen), F.col("_s"), lead=("base_hour", "adjusted_hour"))


def join_nearest_existing(rows: DataFrame, stats: DataFrame, stats_rows: int) -> DataFrame:
    """Nearest-hour statistics when that hour has a statistics row, else own hour."""
    r = _attach(rows, stats, stats_rows, base=True, near=True)
    chosen = F.when(F.col("near").isNotNull(), F.col("near")).otherwise(F.col("own"))
    r = r.withColumn("_s", chosen).withColumn("join_hour", F.col("_s.hour"))
    return _flatten(r, F.col("_s"), lead=("join_hour",))


def join_nearest_fill(rows: DataFrame, stats: DataFrame, stats_rows: int) -> DataFrame:
    """Nearest-hour statistics, each NULL statistic filled from the own hour;
    ``hour`` names the nearest hour's row and is not filled."""
    r = _attach(rows, stats, stats_rows, base=True, near=True)
    return r.select(
        *READING_COLUMNS, "base_hour", "adjusted_hour",
        F.col("near.hour").alias("hour"),
        *[F.coalesce(F.col(f"near.{c}"), F.col(f"own.{c}")).alias(c) for c in STAT_COLUMNS],
    )


def union_matched_fallback(rows: DataFrame, stats: DataFrame, stats_rows: int) -> DataFrame:
    """The fallback join written as matched rows UNION ALL retried rows.

    Gives the same rows as ``join_nearest_fallback``, which needs no union;
    kept for callers that want the two halves explicitly.
    """
    r = _attach(rows, stats, stats_rows, base=True, near=True)
    matched = r.where(F.col("near.mean_column1").isNotNull())
    retried = r.where(F.col("near.mean_column1").isNull())
    lead = ("base_hour", "adjusted_hour")
    return _flatten(matched, F.col("near"), lead).unionByName(_flatten(retried, F.col("own"), lead))


def fill_from_hour(rows: DataFrame, measures=MEASURES) -> DataFrame:
    """Each missing measure filled with the mean of its own hour; all else as it is.

    Means are taken over the values that were present, so filling doesn't change
    them. A value stays NULL if its hour has none or the row has no time. The means
    are one row for each hour, attached without a shuffle of the rows while they are
    few. NaN measures must have been read as NULL.
    """
    keyed = with_hour(rows, name="_hour")
    means = keyed.where(F.col("_hour").isNotNull()).groupBy("_hour").agg(*[F.avg(m).alias(f"_mean_{m}") for m in measures])
    means, hours = materialized_stats(means)
    filled = _left_join(keyed, broadcast_if_small(means, hours), "_hour", null_safe=False)
    return filled.select(*[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in measures else F.col(c) for c in rows.columns])
