"""Row cleaning for readings tables.

Three presets exist because the pipeline and the database queries clean
differently:

* ``clean`` (the default): blank labels are dropped, NULL times are kept,
  any Unicode digit keeps a label, and repeated rows are removed last.
* ``clean_sql``: only NULL and '' labels are dropped, NULL times are dropped,
  only 0-9 keeps a label, then ``DISTINCT``.
* ``clean_sql_dedup_first``: ``DISTINCT`` on the raw rows first, then the
  ``clean_sql`` filters, so labels blanked afterwards may leave repeats.

All are narrow transformations plus at most one ``distinct`` shuffle, so
Catalyst pushes the column and hour filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horae.functions.columns import (
    blank_unless_digit,
    floor_hour,
    has_digit,
    is_blank,
    nan_to_null,
)

MEASURES = ("column1", "column2")
LABEL = "column3"
TIME = "column4"
READING_COLUMNS = ("column1", "column2", "column3", "column4")
EXCLUDED_HOURS = (1, 2)


def nan_as_null(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Replace NaN in the measure columns by NULL, keeping column order."""
    return df.select(*[nan_to_null(c).alias(c) if c in measures else F.col(c) for c in df.columns])


def drop_blank(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Drop rows whose label is NULL, empty or white space only."""
    return df.where(~is_blank(label))


def drop_empty(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Drop rows whose label is NULL or exactly ''; white-space labels stay."""
    return df.where(F.col(label).isNotNull() & (F.col(label) != F.lit("")))


def exclude_hours(df: DataFrame, time: str = TIME, hours=EXCLUDED_HOURS, keep_null_times: bool = True) -> DataFrame:
    """Drop rows whose hour of day is in ``hours``.

    With ``keep_null_times`` a row without a time survives; otherwise it is
    dropped too, as a SQL ``NOT BETWEEN`` filter does.
    """
    in_hours = F.hour(F.col(time)).isin(*hours)
    if keep_null_times:
        return df.where(~F.coalesce(in_hours, F.lit(False)))
    return df.where(F.col(time).isNotNull() & ~in_hours)


def blank_without_digit(df: DataFrame, label: str = LABEL, ascii_only: bool = False) -> DataFrame:
    """Set a label that holds no digit to ''; NULL labels also become ''."""
    return df.select(*[blank_unless_digit(label, ascii_only).alias(c) if c == label else F.col(c) for c in df.columns])


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal."""
    return df.distinct()


def clean_keep_duplicates(df: DataFrame) -> DataFrame:
    """Default cleaning without removing repeated rows; no shuffle."""
    df = nan_as_null(df)
    df = drop_blank(df)
    df = exclude_hours(df, keep_null_times=True)
    return blank_without_digit(df)


def clean(df: DataFrame) -> DataFrame:
    """Default cleaning: drop blank labels and hours 1-2, blank digit-free labels, dedup."""
    return clean_keep_duplicates(df).distinct()


def clean_by_hour(df: DataFrame) -> DataFrame:
    """Default cleaning with each row's hour attached; repeats removed globally.

    The hour is a function of the row, so the distinct over the five columns
    equals the distinct over the four readings columns.
    """
    return clean_keep_duplicates(df).withColumn("hour", floor_hour(TIME)).distinct()


def clean_sql(df: DataFrame) -> DataFrame:
    """Database-style cleaning: NULL/'' labels, NULL times and hours 1-2 out, 0-9 test, distinct."""
    df = nan_as_null(df)
    df = drop_empty(df)
    df = exclude_hours(df, keep_null_times=False)
    return blank_without_digit(df, ascii_only=True).distinct()


def clean_sql_dedup_first(df: DataFrame) -> DataFrame:
    """Database-style cleaning that removes repeated raw rows first and keeps later repeats."""
    df = nan_as_null(df).distinct()
    df = drop_empty(df)
    df = exclude_hours(df, keep_null_times=False)
    return blank_without_digit(df, ascii_only=True)


def dedup_on_keys(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per distinct key, the survivor being the row smallest by ``order_by``.

    Uses ``min_by`` over a struct, a partial aggregation, so a hot key is
    reduced map-side instead of being sorted in one task as a window would.
    """
    keys = list(keys)
    order_by = list(order_by)
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) for c in order_by])
    survivor = F.min_by(F.struct(*[F.col(c) for c in others]), order_struct).alias("_s")
    out = df.groupBy(*keys).agg(survivor)
    return out.select(*[F.col(f"_s.{c}").alias(c) if c in others else F.col(c) for c in df.columns])


def cleaning_audit(df: DataFrame) -> DataFrame:
    """Count what each step of the default cleaning does, with one shuffle.

    Rows are grouped by their cleaned value and the step that drops them, so
    repeated rows collapse map-side; a global sum then yields one row:
    rows_in, blank_dropped, hour_dropped, label_blanked, repeats_dropped,
    rows_out.
    """
    df = nan_as_null(df)
    blank = is_blank(LABEL)
    in_hours = F.coalesce(F.hour(F.col(TIME)).isin(*EXCLUDED_HOURS), F.lit(False))
    step = F.when(blank, F.lit(1)).when(in_hours, F.lit(2)).otherwise(F.lit(0))
    blanked = ~F.coalesce(has_digit(LABEL), F.lit(False))
    per_row = df.select(
        "column1", "column2", blank_unless_digit(LABEL).alias(LABEL), TIME,
        step.alias("step"), blanked.alias("blanked"),
    )
    groups = per_row.groupBy("column1", "column2", LABEL, TIME, "step").agg(
        F.count(F.lit(1)).alias("m"),
        F.count_if(F.col("blanked")).alias("b"),
    )
    kept = F.col("step") == 0
    totals = groups.agg(
        F.sum("m").alias("rows_in"),
        F.sum(F.when(F.col("step") == 1, F.col("m")).otherwise(0)).alias("blank_dropped"),
        F.sum(F.when(F.col("step") == 2, F.col("m")).otherwise(0)).alias("hour_dropped"),
        F.sum(F.when(kept, F.col("b")).otherwise(0)).alias("label_blanked"),
        F.sum(F.when(kept, F.col("m")).otherwise(0)).alias("_kept"),
        F.count_if(kept).alias("rows_out"),
    )
    return totals.select(
        F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce("blank_dropped", F.lit(0)).cast("bigint").alias("blank_dropped"),
        F.coalesce("hour_dropped", F.lit(0)).cast("bigint").alias("hour_dropped"),
        F.coalesce("label_blanked", F.lit(0)).cast("bigint").alias("label_blanked"),
        (F.coalesce("_kept", F.lit(0)) - F.col("rows_out")).cast("bigint").alias("repeats_dropped"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
    )
