"""Inputs on which single steps are easily wrong: missing columns' values, infinite values, split tables."""

import datetime as dt
import math

import numpy as np

from horae.functions.columns import format_colon_timestamp
from horae.functions.special import betainc, gammainc
from horae.operators.intervals import bootstrap_means
from horae.operators.profiling import histogram_kde
from horae.operators.quantiles import exact_medians
from horae.plans import streaming_queries
from horae.plans.readings_queries import hourly_stats
from pyspark.sql import functions as F

READINGS = "column1 double, column2 double, column3 string, column4 timestamp_ntz"


def test_bootstrap_uses_values_beside_missing_ones(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 2 == 0, 1.0).alias("column1"), F.when(F.col("id") % 2 == 0, 0.0).otherwise(100.0).alias("column2"))
    means = {r.column: r.m for r in bootstrap_means(rows, replicates=50).groupBy("column").agg(F.avg("mean").alias("m")).collect()}
    assert means["column1"] == 1.0 and abs(means["column2"] - 50) < 2
    none = rows.withColumn("column1", F.lit(None).cast("double"))
    assert {r.column for r in bootstrap_means(none, replicates=5).collect()} == {"column2"}


def test_median_with_infinite_values(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, math.inf, math.inf, -math.inf]
    rows = spark.createDataFrame([(1, x) for x in values] + [(2, math.inf)] * 6 + [(3, 7.0)], "hour int, v double")
    found = {r.hour: r.median_v for r in exact_medians(rows, ["hour"], ["v"], max_slice=2, buckets=4).collect()}
    assert found == {1: 3.5, 2: math.inf, 3: 7.0}


def test_times_keep_clear_of_the_session_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),), (dt.datetime(2025, 3, 9, 2, 30, 1, 45678),), (None,)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in rows.select(format_colon_timestamp("t")).collect()] == ["2025-03-09 02:30:00:000", "2025-03-09 02:30:01:045", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_density_of_a_constant_column(spark):
    found = histogram_kde(spark.range(100).select(F.lit(5.0).alias("column1"), F.col("id").cast("double").alias("column2")))
    assert found.where("column = 'column1' and density is not null").count() == 0
    assert found.where("column = 'column2' and density > 0").count() == 200


def test_streams_read_tables_of_several_files(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/readings.parquet")
    parts = [rows.where("column4 is not null and column1 < 80"), rows.where("column4 is null or column1 >= 80 or column1 is null")]
    for part in parts:  # the first file has no missing times
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/readings.parquet")
    found, expected = streaming_queries.stream_hourly_stats(spark, scratch), hourly_stats(spark, scratch)
    key = ["hour", "unique_values_count"]
    assert found.count() == expected.count() and found.select(*key).exceptAll(expected.select(*key)).count() == 0


def test_incomplete_beta_and_gamma():
    x = np.linspace(0, 1, 21)
    assert np.allclose(betainc(1.0, 3.0, x), 1 - (1 - x) ** 3, atol=1e-13)
    assert np.allclose(betainc(2.0, 2.0, x), x**2 * (3 - 2 * x), atol=1e-13)
    assert abs(betainc(5e5, 0.5, np.array([5e5 / (5e5 + 1.96**2 / 2)]))[0] - 0.05) < 1e-4
    y = np.linspace(0, 60, 200)
    assert np.allclose(gammainc(1.0, y), 1 - np.exp(-y), atol=1e-13)
    for a in (3, 20):
        assert np.allclose(gammainc(float(a), y), 1 - sum(np.exp(-y) * y**k / math.factorial(k) for k in range(a)), atol=1e-12)
