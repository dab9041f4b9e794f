"""How far the distribution of each day departs from that of the whole table.

The distance is the largest gap between two shares: of the day's values up to v, and
of all values up to v, over every v. Equal values of a day are counted first. The
counts are then sorted by value over all tasks, each task follows the running
counts of its own range for every day in it, and the totals of the ranges below
shift its gaps into place. So neither a day nor a frequent value meets in one task,
and a task remembers a few numbers for each day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horae.operators.profiling import MEASURES
from horae.session import ScratchSpace, broadcast_if_small, materialize

RANGE_SCHEMA = "column string, day_no int, part int, count bigint, above double, below double"


def _range_gaps(batches):
    """For one sorted range of values: rows of each day, and the extreme gaps of its running share.

    Rows hold ``m`` of the ``day_rows`` values of a day and of the ``all_rows`` of the
    column. A NULL day only counts in the whole. The row without a day that this adds
    for each column holds the number of all its values in the range.
    """
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    totals, days, held = {}, {}, None
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        # A value's rows, one for each day, may go on in the next batch.
        last = (batch["column"] == batch["column"].iloc[-1]) & (batch["x"] == batch["x"].iloc[-1])
        held = batch[last]
        _follow(batch[~last], totals, days)
    if held is not None:
        _follow(held, totals, days)
    rows = [(column, None, part, count, None, None) for column, count in totals.items()]
    rows += [(column, day, part, *found) for (column, day), found in days.items()]
    out = pd.DataFrame(rows, columns=["column", "day_no", "part", "count", "above", "below"])
    yield out.astype({"day_no": "Int32", "part": "int32", "count": "int64", "above": "float64", "below": "float64"})


def _follow(batch: pd.DataFrame, totals: dict, days: dict) -> None:
    for column, rows in batch.groupby("column", sort=False):
        x, m = rows["x"].to_numpy(), rows["m"].to_numpy()
        ends = np.append(np.flatnonzero(x[1:] != x[:-1]), len(x) - 1)
        upto = totals.get(column, 0) + np.cumsum(m)[ends]
        value = np.searchsorted(ends, np.arange(len(x)))
        after, before = upto[value], np.append(totals.get(column, 0), upto)[value]
        totals[column] = int(upto[-1])
        rows = rows.assign(after=after / rows["all_rows"], before=before / rows["all_rows"])
        for day, own in rows[rows["day_no"].notna()].groupby("day_no", sort=False):
            count, above, below = days.get((column, int(day)), (0, -np.inf, -np.inf))
            m, size = own["m"].to_numpy(), own["day_rows"].to_numpy()
            running = count + np.cumsum(m)
            above = max(above, float(np.max(running / size - own["after"])))
            below = max(below, float(np.max(own["before"] - (running - m) / size)))
            days[column, int(day)] = (int(running[-1]), above, below)


def daily_drift(df: DataFrame, columns=MEASURES, time: str = "column4", partitions: int | None = None) -> DataFrame:
    """One row per column and day with a value: column, day, n, mean, drift (0 to 1).

    NULL and NaN values don't count; repeated rows count each time. Rows without a
    time belong to no day but to the whole. ``partitions`` (by default
    ``spark.sql.shuffle.partitions``) is the number of ranges of values.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    day_no = F.unix_date(F.to_date(time)).alias("day_no")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("x")) for c in columns])
    values = df.select(day_no, F.inline(pairs)).where(F.col("x").isNotNull())
    scratch = ScratchSpace(spark)
    try:
        counted = scratch.materialize(values.groupBy("column", "day_no", "x").agg(F.count(F.lit(1)).alias("m")), "value-counts")
        days = counted.groupBy("column", "day_no").agg(
            F.sum("m").alias("day_rows"), (F.sum(F.col("x") * F.col("m")) / F.sum("m")).alias("mean")
        )
        days = materialize(days.withColumn("all_rows", F.sum("day_rows").over(Window.partitionBy("column"))), "days")
        sizes = days.select(F.col("column").alias("c"), F.col("day_no").alias("d"), "day_rows", "all_rows")
        same_day = (F.col("column") == F.col("c")) & F.col("day_no").eqNullSafe(F.col("d"))
        sized = counted.join(broadcast_if_small(sizes, days.count()), same_day).drop("c", "d")
        ordered = sized.repartitionByRange(partitions, "column", "x").sortWithinPartitions("column", "x")
        ranges = materialize(ordered.mapInPandas(_range_gaps, RANGE_SCHEMA), "day-ranges")
    finally:
        scratch.release()
    return _placed_gaps(ranges, days)


def _placed_gaps(ranges: DataFrame, days: DataFrame) -> DataFrame:
    """The largest gap of each day, once the values in the ranges below each range are counted in."""
    below = lambda *keys: Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = ranges.where("day_no IS NULL").select(
        F.col("column").alias("c"), F.col("part").alias("p"), F.coalesce(F.sum("count").over(below("column")), F.lit(0)).alias("all_below")
    )
    own = ranges.where("day_no IS NOT NULL").withColumn("day_below", F.coalesce(F.sum("count").over(below("column", "day_no")), F.lit(0)))
    placed = own.join(whole, (F.col("column") == F.col("c")) & (F.col("part") == F.col("p"))).join(days, ["column", "day_no"])
    shift = F.col("day_below") / F.col("day_rows") - F.col("all_below") / F.col("all_rows")
    gap = F.max(F.greatest(F.col("above") + shift, F.col("below") - shift, F.lit(0.0)))
    return placed.groupBy("column", F.date_from_unix_date("day_no").alias("day"), F.col("day_rows").alias("n"), "mean").agg(
        F.least(gap, F.lit(1.0)).alias("drift")
    )
