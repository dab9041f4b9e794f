import datetime as dt

from pyspark.sql import functions as F

from horae.functions.columns import has_digit
from horae.sources.synthetic import generate_readings, inject_duplicates


def test_generated_laws(spark):
    base = generate_readings(spark, 40000, rows_per_day=10000)
    s = base.agg(
        F.avg("column1").alias("m1"), F.stddev("column1").alias("s1"),
        F.min("column2").alias("lo2"), F.max("column2").alias("hi2"),
        F.min(F.length("column3")).alias("lmin"), F.max(F.length("column3")).alias("lmax"),
        F.avg((~has_digit("column3")).cast("double")).alias("no_digit"),
        F.min("column4").alias("t0"), F.max("column4").alias("t1"),
    ).first()
    assert abs(s.m1 - 80) < 0.5 and abs(s.s1 - 20) < 0.5
    assert s.lo2 >= 25 and s.hi2 <= 135
    assert s.lmin == 7 and s.lmax == 15
    assert 0.32 < s.no_digit < 0.42
    assert (s.t1 - s.t0).total_seconds() < 4 * 86400
    again = generate_readings(spark, 40000, rows_per_day=10000, partitions=7)
    assert base.exceptAll(again).count() == 0


def test_duplicates_ratio(spark):
    base = generate_readings(spark, 50000)
    dup = inject_duplicates(base)
    ratio = dup.count() / base.count()
    assert 1.08 < ratio < 1.12
    assert dup.distinct().count() == base.count()


def test_generated_export(spark, small_dir):
    from horae.plans import exports

    count = spark.read.parquet(f"{small_dir}/readings.parquet").count()
    rows = exports.generate_readings(spark, small_dir)
    times = {r.column4 for r in rows.select("column4").distinct().collect()}
    start = dt.datetime(2025, 1, 1)
    assert times == {start + dt.timedelta(milliseconds=k * 864 // 10) for k in range(count)}
    assert rows.distinct().count() == count < rows.count() < 1.2 * count
    assert rows.where("column1 is null or column2 is null or column3 is null").count() == 0
