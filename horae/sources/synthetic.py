"""Synthetic readings for load tests, generated in parallel from ``spark.range``.

Every random number is a hash of (seed, row id, stream), so a row is the
same whichever task computes it and however the range is partitioned.
Measures follow these laws: column1 normal(80, 20), not
clamped; column2 Laplace(80, 20) with probability 0.9, else
25 + 15 * exponential(1.5), clamped to [25, 135]; labels of 7 to 15
characters, letters and digits with probability 0.75, letters only
otherwise; times evenly spaced, ``rows_per_day`` a day, cut to milliseconds.
``inject_duplicates`` repeats 6% of rows once and 2% twice.
"""

from __future__ import annotations

import datetime as dt
import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.functions.columns import format_colon_timestamp

LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_MASK53 = (1 << 53) - 1


def uniform(seed: int, stream: int, *keys) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of (seed, stream, keys)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *keys)
    return h.bitwiseAND(F.lit(_MASK53)) / F.lit(float(1 << 53))


def _normal(seed, stream, key, mean, sd):
    u1 = 1.0 - uniform(seed, stream, key)
    u2 = uniform(seed, stream + 1, key)
    return F.lit(mean) + F.lit(sd) * F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def _laplace(seed, stream, key, loc, scale):
    v = uniform(seed, stream, key) - 0.5
    return F.lit(loc) - F.lit(scale) * F.signum(v) * F.log(1.0 - 2.0 * F.abs(v))


def _exponential(seed, stream, key, scale):
    return -F.lit(scale) * F.log(1.0 - uniform(seed, stream, key))


def _clamp(x, lo, hi):
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def _label(seed, key):
    length = F.lit(7) + F.floor(uniform(seed, 20, key) * 9).cast("int")
    with_digits = uniform(seed, 21, key) < 0.75

    def pick(alphabet):
        return F.array_join(
            F.transform(
                F.sequence(F.lit(1), length),
                lambda i: F.substring(F.lit(alphabet), (F.floor(uniform(seed, 22, key, i) * len(alphabet)) + 1).cast("int"), 1),
            ),
            "",
        )

    return F.when(with_digits, pick(LETTERS_AND_DIGITS)).otherwise(pick(LETTERS))


def generate_readings(
    spark: SparkSession,
    num_rows: int,
    rows_per_day: int = 1_000_000,
    start: dt.datetime = dt.datetime(2025, 1, 1),
    seed: int = 7,
    time_as_text: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """``num_rows`` readings (before duplication) with the generator's distributions."""
    ids = spark.range(0, num_rows, numPartitions=partitions) if partitions else spark.range(0, num_rows)
    key = F.col("id")
    lap = _clamp(_laplace(seed, 10, key, 80.0, 20.0), 25.0, 135.0)
    tail = _clamp(F.lit(25.0) + F.lit(15.0) * _exponential(seed, 11, key, 1.5), 25.0, 135.0)
    micros_step = 86_400_000_000 // rows_per_day
    offset_ms = F.floor(key * F.lit(micros_step) / 1000).cast("long")
    start_lit = F.lit(start).cast("timestamp_ntz")
    time = start_lit + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (offset_ms / 1000).cast("decimal(18,3)"))
    out = ids.select(
        key.alias("id"),
        _normal(seed, 1, key, 80.0, 20.0).alias("column1"),
        F.when(uniform(seed, 12, key) < 0.9, lap).otherwise(tail).alias("column2"),
        _label(seed, key).alias("column3"),
        time.alias("column4"),
    )
    if time_as_text:
        out = out.withColumn("column4", format_colon_timestamp("column4"))
    return out.drop("id")


def inject_duplicates(df: DataFrame, seed: int = 7) -> DataFrame:
    """Repeat 6% of rows once and 2% twice (a row's fate is a hash of its values)."""
    u = uniform(seed, 30, *[F.col(c) for c in df.columns])
    copies = F.when(u < 0.06, 2).when(u < 0.08, 3).otherwise(1)
    return df.select("*", F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).drop("_copy")
