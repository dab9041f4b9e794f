"""Stretches of time in which a measure delivered no usable value.

Time is cut into slots as long as the shortest gap that counts. No gap lies within a
slot, so the first and last usable time of each slot are enough to find all gaps.
What is sorted grows with the span of time and not with the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horae.functions.columns import epoch_micros, nan_to_null
from horae.operators.profiling import MEASURES
from horae.session import broadcast_if_small, materialize

SHORTEST_GAP = dt.timedelta(minutes=10)


def measure_gaps(df: DataFrame, columns=MEASURES, time: str = "column4", shortest: dt.timedelta = SHORTEST_GAP) -> DataFrame:
    """One row per column and gap: column, gap_start, gap_end, seconds, rows_without_value.

    A gap lies between neighbouring times with a usable value that are ``shortest`` or more
    apart. ``rows_without_value`` counts the rows within it; 0 means that none came at
    all. NULL and NaN aren't usable. Rows without a time don't count.
    """
    width = shortest // dt.timedelta(microseconds=1)
    slot = F.floor(epoch_micros(time) / width).alias("slot")
    usable = F.array(*[F.struct(F.lit(c).alias("column"), nan_to_null(c).isNotNull().alias("usable")) for c in columns])
    rows = df.where(F.col(time).isNotNull()).select(F.col(time).alias("t"), slot, F.inline(usable))
    used = materialize(rows.where("usable").groupBy("column", "slot").agg(F.min("t").alias("first"), F.max("t").alias("last")), "used-slots")
    # Rows without a value lie before or after the usable ones of their slot, or in a slot without any.
    lacking = rows.where("not usable").join(broadcast_if_small(used, used.count()), ["column", "slot"], "left")
    lacking = lacking.groupBy("column", "slot").agg(
        F.count_if(F.col("t") < F.col("first")).alias("before"),
        F.count_if(F.col("t") > F.col("last")).alias("after"),
        F.count_if(F.col("first").isNull()).alias("alone"),
    )
    in_order = Window.partitionBy("column").orderBy("slot")
    slots = used.join(lacking, ["column", "slot"], "full").fillna(0, ["before", "after", "alone"]).withColumn("passed", F.sum("alone").over(in_order))
    ends = slots.where("first is not null").withColumn("prior", F.lag(F.struct("last", "after", "passed")).over(in_order))
    length = epoch_micros("first") - epoch_micros("prior.last")
    return ends.where(length >= width).select(
        "column",
        F.col("prior.last").alias("gap_start"),
        F.col("first").alias("gap_end"),
        (length / 1e6).alias("seconds"),
        (F.col("prior.after") + F.col("passed") - F.col("prior.passed") + F.col("before")).alias("rows_without_value"),
    )
