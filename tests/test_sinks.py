import datetime as dt

import pytest

from horae.sinks.batches import export_in_batches, read_batches, write_batches
from horae.sinks.files import read_by_format, read_csv, write_by_format, write_csv

SCHEMA = "column1 double, column2 double, column3 string, column4 timestamp_ntz"


def test_csv_round_trip_keeps_text_and_microseconds(spark, scratch):
    rows = [
        (1.5, 2.0, "  padded\t", dt.datetime(2025, 1, 1, 0, 0, 0, 123456)),
        (None, 3.0, "x,y\"z", None),
        (4.0, None, "ünï ٣", dt.datetime(2025, 1, 2)),
        (5.0, None, "two\nlines", None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df, f"{scratch}/out")
    write_csv(df, f"{scratch}/out")
    back = sorted(read_csv(spark, f"{scratch}/out", SCHEMA).collect(), key=str)
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    with open(next((p for p in __import__("glob").glob(f"{scratch}/out/part-*"))), encoding="utf-8") as fh:
        assert fh.readline().strip() == "column1,column2,column3,column4"


def test_by_format_refuses_unknown_formats(spark, scratch):
    df = spark.createDataFrame([(1.0, 1.0, "a1", None)], SCHEMA)
    with pytest.raises(ValueError):
        write_by_format(df, "json", f"{scratch}/never")
    import os

    assert not os.path.exists(f"{scratch}/never")
    write_by_format(df, "parquet", f"file://{scratch}/p")
    assert read_by_format(spark, "parquet", f"{scratch}/p", SCHEMA).count() == 1


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_two_batches_of_three_rows_read_back_six(spark, scratch, fmt):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "column1 long, column2 string")
    write_batches([df, df], f"{scratch}/t", fmt, f"{scratch}/ck")
    back = read_batches(spark, f"{scratch}/t", fmt, "column1 long, column2 string")
    assert sorted(r.column1 for r in back.collect()) == [1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_batched_export_resumes_without_loss_or_doubles(spark, scratch, fmt):
    src = spark.range(0, 2500).selectExpr(
        "cast(id as double) AS column1", "cast(id % 7 as double) AS column2",
        "concat('l', cast(id % 13 as string)) AS column3", "timestamp_ntz'2025-01-01 00:00:00' AS column4",
    ).union(spark.range(0, 20).selectExpr("1.0", "1.0", "'dup1'", "timestamp_ntz'2025-01-01 00:00:00'"))
    target, ck = f"{scratch}/t", f"{scratch}/ck"
    # A stale file in the target must be replaced by the first batch.
    spark.range(3).write.parquet(f"{target}/old")
    calls = 0
    while not export_in_batches(src, target, fmt, ck, batch_rows=300, batches_per_job=2, max_jobs=1):
        calls += 1
    assert calls >= 4
    back = read_batches(spark, target, fmt, SCHEMA)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


@pytest.mark.parametrize("stage, fmt", [("transform", "csv"), ("aggregate", "parquet"), ("full", "parquet")])
def test_etl_job_stages(spark, small_dir, scratch, stage, fmt):
    from horae.plans.exports import etl_job
    from horae.plans.tables import read_readings

    rows = etl_job(read_readings(spark, small_dir), stage, fmt, f"{scratch}/{stage}")
    assert rows.count() > 0
    with pytest.raises(ValueError):
        etl_job(read_readings(spark, small_dir), "reshape", fmt, f"{scratch}/x")


def test_batched_export_survives_other_splits(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/readings.parquet").repartition(7).write.option("parquet.block.size", 20_000).parquet(f"{scratch}/in")
    src = spark.read.parquet(f"{scratch}/in")
    calls = 0
    while not export_in_batches(src, f"{scratch}/t", "parquet", f"{scratch}/ck", batch_rows=300, batches_per_job=2, max_jobs=1):
        calls += 1
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(10_000 * calls))
        src = spark.read.parquet(f"{scratch}/in")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    back = read_batches(spark, f"{scratch}/t", "parquet", SCHEMA)
    assert calls >= 2 and back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_export_job_releases_its_intermediates(spark, small_dir, scratch):
    import glob

    from horae.plans.exports import enrich_to_parquet
    from horae.plans.tables import read_readings
    from horae.session import checkpoint_dir

    before = set(glob.glob(f"{checkpoint_dir(spark)}/clean-rows-*"))
    rows = enrich_to_parquet(read_readings(spark, small_dir), f"{scratch}/out")
    assert rows.count() > 0
    assert set(glob.glob(f"{checkpoint_dir(spark)}/clean-rows-*")) == before


def test_batches_are_listed_by_file_and_not_copied(spark, scratch):
    import glob

    spark.range(1000).selectExpr("id AS column1", "id % 3 AS batch_no").repartition(6).write.parquet(f"{scratch}/in put")
    src = spark.read.parquet(f"{scratch}/in put")
    for _ in range(2):  # a finished export writes nothing anew
        assert export_in_batches(src, f"{scratch}/t", "parquet", f"{scratch}/ck", batch_rows=64, batches_per_job=5)
    assert glob.glob(f"{scratch}/ck/files-*") and not glob.glob(f"{scratch}/ck/rows-*")
    sizes = spark.read.parquet(f"{scratch}/t").groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in sizes] == [64] * 15 + [40]
    assert {r.column1 for r in spark.read.parquet(f"{scratch}/t").collect()} == set(range(1000))
    none = src.where("false")
    assert export_in_batches(none, f"{scratch}/n", "parquet", f"{scratch}/nk") and spark.read.schema(src.schema).parquet(f"{scratch}/n").count() == 0
