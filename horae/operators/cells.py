"""Columns reduced to counted cells, so that later work doesn't grow with the rows.

A cell holds the number and the mean of the values in a narrow range. Ranges are
narrow where values are dense and widen in proportion to the distance from there: they
are equally wide on the scale asinh((x - median) / spread). A single value far away
hence leaves the others in as many cells as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horae.operators.profiling import MEASURES, long_values


def counted_cells(df: DataFrame, columns=MEASURES, cells: int = 20_000) -> DataFrame:
    """``column``, ``cell``, ``w`` (count), ``xm`` (mean) and ``spread`` of each cell with values.

    NULL and NaN don't count. Infinite values have cells of their own. ``spread`` is the
    distance between the column's quartiles, or else its range or 1. Two scans; only
    one row for each cell and task is shuffled.
    """
    values = long_values(df, columns)
    finite = F.when(F.abs("x") < float("inf"), F.col("x"))
    quartiles = F.percentile_approx(finite, [0.25, 0.5, 0.75], 1000)
    frame = values.groupBy("column").agg(F.min(finite).alias("least"), F.max(finite).alias("most"), quartiles.alias("q"))
    spread = F.coalesce(*(F.when(gap > 0, gap) for gap in (F.col("q")[2] - F.col("q")[0], F.col("most") - F.col("least"))), F.lit(1.0))
    frame = frame.select("column", "least", "most", F.col("q")[1].alias("middle"), spread.alias("spread"))
    scaled = lambda x: F.asinh((F.col(x) - F.col("middle")) / F.col("spread"))
    share = F.when(F.col("most") > F.col("least"), (scaled("x") - scaled("least")) / (scaled("most") - scaled("least"))).otherwise(0.0)
    cell = F.when(F.abs("x") < float("inf"), F.least(F.floor(share * cells), F.lit(cells - 1))).when(F.col("x") > 0, cells).otherwise(-1)
    placed = values.join(F.broadcast(frame), "column").select("column", "x", "spread", cell.cast("int").alias("cell"))
    return placed.groupBy("column", "cell").agg(F.count("*").alias("w"), F.avg("x").alias("xm"), F.first("spread").alias("spread"))
