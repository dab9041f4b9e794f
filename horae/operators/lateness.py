"""What late rows change: means of an hour as published, and as they end up.

A reading has two times: its own (``column4``) and that of its arrival. An hour is
published once it has ended and an allowance for late rows has passed; rows that
arrive after that only count in its final means. Comparing both shows which
allowance is worth waiting for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horae.functions.columns import floor_hour
from horae.operators.cleaning import READING_COLUMNS, clean_keep_duplicates

DEFAULT_ALLOWANCE = dt.timedelta(hours=2)


def first_arrivals(feed: DataFrame, arrival: str = "arrived_at") -> DataFrame:
    """Cleaned distinct readings with the earliest arrival of the rows that became each.

    One shuffle, of rows already merged within their task, so that repeated
    deliveries of a reading never meet in number.
    """
    return clean_keep_duplicates(feed.select(*READING_COLUMNS, arrival)).groupBy(*READING_COLUMNS).agg(F.min(arrival).alias(arrival))


def hourly_restatement(feed: DataFrame, allowance: dt.timedelta = DEFAULT_ALLOWANCE, arrival: str = "arrived_at") -> DataFrame:
    """Per hour: rows on time and late, and each measure's mean at closing and in the end.

    An hour closes ``allowance`` after its end; a row that arrives at that moment or
    later is late. Rows without a time belong to no hour. A mean without values is
    NULL. Both means come from one aggregation, which needs a few sums for each hour,
    so a busy hour isn't gathered anywhere.
    """
    rows = first_arrivals(feed, arrival).where(F.col("column4").isNotNull()).withColumn("hour", floor_hour("column4"))
    on_time = F.col(arrival) < F.col("hour") + F.lit(dt.timedelta(hours=1) + allowance)
    means = [
        F.avg(value).alias(f"mean_{measure}_{state}")
        for measure in ("column1", "column2")
        for state, value in (("closed", F.when(on_time, F.col(measure))), ("final", F.col(measure)))
    ]
    return rows.groupBy("hour").agg(F.count_if(on_time).alias("rows_on_time"), F.count_if(~on_time).alias("rows_late"), *means)
