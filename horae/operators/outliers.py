"""Readings whose measure lies far from what is usual in their hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horae.operators.hourly import with_hour
from horae.operators.profiling import MEASURES
from horae.operators.quantiles import exact_medians
from horae.session import broadcast_if_small, materialize

LIMIT = 3.5
# For a normal distribution, the median distance from the median over the standard deviation.
NORMAL_MAD = 0.6745


def hourly_outliers(rows: DataFrame, measures=MEASURES, limit: float = LIMIT) -> DataFrame:
    """One row per cleaned row and measure whose value is an outlier of its hour.

    Columns: column, value, column3, column4, hour, median, mad (median distance from the
    median) and score, the distance in robust standard deviations; NULL if ``mad`` is 0,
    where every other value than the median is an outlier. Infinite values are neither used nor listed.

    Both medians are exact, and found without bringing an hour together. Their tables
    have one row for each hour, so that the rows themselves aren't shuffled.
    """
    finite = [F.when(F.abs(m) < float("inf"), F.col(m)).alias(m) for m in measures]
    keyed = with_hour(rows).where(F.col("hour").isNotNull()).select("column3", "column4", "hour", *finite)

    def beside_medians(values: DataFrame, names) -> DataFrame:
        medians = materialize(exact_medians(values, ["hour"], names), "medians")
        return values.join(broadcast_if_small(medians, medians.count()), "hour")

    near = beside_medians(keyed, measures)
    near = near.select("*", *[F.abs(F.col(m) - F.col(f"median_{m}")).alias(f"away_{m}") for m in measures])
    near = beside_medians(near, [f"away_{m}" for m in measures])
    judged = F.array(*[
        F.struct(F.lit(m).alias("column"), F.col(m).alias("value"), F.col(f"median_{m}").alias("median"), F.col(f"median_away_{m}").alias("mad"))
        for m in measures
    ])
    found = near.select("column3", "column4", "hour", F.inline(judged))
    away = NORMAL_MAD * (F.col("value") - F.col("median"))
    return found.where(F.abs(away) > limit * F.col("mad")).select(
        "column", "value", "column3", "column4", "hour", "median", "mad", F.when(F.col("mad") > 0, away / F.col("mad")).alias("score")
    )
