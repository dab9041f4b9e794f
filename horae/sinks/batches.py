"""Resumable batch-by-batch export into one target folder.

Rows are numbered by source file and place in the file, and cut into batches of
``batch_rows``. The list of files with the number of each one's first row is all that
the export keeps, so a table that lies in Parquet files isn't copied first; any other
is, once. Each batch lands in its own ``batch=<n>`` folder of the target, written by
Spark's commit protocol:

* the first group of batches of a fresh run replaces whatever the target
  holds; later groups add their batch folders with dynamic partition
  overwrite, so replaying a group after a stop rewrites exactly its own
  folders and never doubles rows;
* after each group commits, the number of finished batches is recorded in
  the caller's checkpoint folder; a restart resumes after the last
  finished group;
* write errors propagate (nothing is swallowed).

Reading the target back (without the ``batch`` column) yields every input
row exactly once, however often the export was stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from horae.session import broadcast_if_small
from horae.sinks.files import CSV_WRITE_OPTIONS, check_format, read_by_format

BATCH_COLUMN = "batch"
# Where a row of a Parquet scan comes from.
FILE, ROW = "_metadata.file_path", "_metadata.row_index"


def first_rows(scan: DataFrame) -> DataFrame:
    """``file``, the number ``start`` of its first row, and ``end``, for each Parquet file that ``scan`` reads."""
    files = scan.groupBy(F.col(FILE).alias("file")).agg((F.max(ROW) + 1).alias("n"))
    # One row for each file.
    end = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0))
    return files.select("file", (end - F.col("n")).alias("start"), end.alias("end"))


def numbered_rows(scan: DataFrame, files: DataFrame, start: int, end: int, batch_rows: int) -> DataFrame:
    """The rows numbered from ``start`` to before ``end`` with their ``batch``; only their files are read."""
    held = files.where((F.col("start") < end) & (F.col("end") > start))
    first, last, count = held.agg(F.min("file"), F.max("file"), F.count("*")).first()
    own = scan.where(F.col(FILE).between(first, last)).select("*", F.col(FILE).alias("_file"), F.col(ROW).alias("_row"))
    starts = held.select(F.col("file").alias("_file"), F.col("start").alias("_start"))
    number = F.col("_start") + F.col("_row")
    placed = own.join(broadcast_if_small(starts, count), "_file").where((number >= start) & (number < end))
    return placed.withColumn(BATCH_COLUMN, F.floor(number / batch_rows).cast("bigint")).drop("_file", "_row", "_start")


def in_files(df: DataFrame, path: str) -> tuple[DataFrame, str]:
    """``df`` if it reads Parquet files directly, else a copy in ``path``; and the path of the copy, or nothing."""
    try:
        df.select(FILE, ROW)
        return df, ""
    except AnalysisException:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path), path


PROGRESS = "done bigint, total bigint, batch_rows bigint, files string, rows string"


def _progress(spark: SparkSession, checkpoint: str):
    """``done`` and ``total`` batches, and the folders of the list of ``files`` and of copied ``rows``; None before the first job."""
    try:
        return spark.read.schema(PROGRESS).json(f"{checkpoint}/progress").orderBy(F.desc("done")).first()
    except AnalysisException:
        return None


def _record(spark: SparkSession, checkpoint: str, *progress) -> None:
    spark.createDataFrame([progress], PROGRESS).coalesce(1).write.mode("overwrite").json(f"{checkpoint}/progress")


def _write_group(rows: DataFrame, target: str, fmt: str, first: bool) -> None:
    writer = rows.repartition(BATCH_COLUMN).write.partitionBy(BATCH_COLUMN).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if first:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(target)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(target)


def export_in_batches(
    df: DataFrame,
    target: str,
    fmt: str,
    checkpoint: str,
    batch_rows: int = 1000,
    batches_per_job: int = 1000,
    max_jobs: int | None = None,
) -> bool:
    """Copy ``df`` into ``target`` batch by batch; return True when every batch is written.

    ``max_jobs`` bounds the groups written in this call (a caller may stop
    early and call again later; the export resumes from ``checkpoint``).
    The source's files must stay as they are until the export has ended; how
    Spark splits them doesn't matter. ``batch_rows`` holds for the whole export.
    """
    fmt = check_format(fmt)
    spark = df.sparkSession
    progress = _progress(spark, checkpoint)
    if progress is None:
        name = uuid.uuid4().hex
        scan, copied = in_files(df, f"{checkpoint}/rows-{name}")
        first_rows(scan).write.parquet(f"{checkpoint}/files-{name}")
        rows = spark.read.parquet(f"{checkpoint}/files-{name}").agg(F.max("end")).first()[0] or 0
        _record(spark, checkpoint, 0, -(-rows // batch_rows), batch_rows, f"{checkpoint}/files-{name}", copied)
        progress = _progress(spark, checkpoint)
    done, total, batch_rows, listed, copied = progress
    scan, files = spark.read.schema(df.schema).parquet(copied) if copied else df, spark.read.parquet(listed)
    jobs = 0
    while done < total:
        if max_jobs is not None and jobs >= max_jobs:
            return False
        upto = min(total, done + batches_per_job)
        group = numbered_rows(scan, files, done * batch_rows, upto * batch_rows, batch_rows)
        _write_group(group, target, fmt, first=(done == 0))
        _record(spark, checkpoint, upto, total, batch_rows, listed, copied)
        done = upto
        jobs += 1
    if total == 0:
        _write_group(df.limit(0).withColumn(BATCH_COLUMN, F.lit(0).cast("bigint")), target, fmt, first=True)
    return True


def write_batches(batches, target: str, fmt: str, checkpoint: str) -> None:
    """Write a finite sequence of DataFrames: the first replaces the target, the rest append.

    Batch ``i`` goes to ``batch=i``; finished batches are recorded in
    ``checkpoint`` so a restarted call skips them.
    """
    fmt = check_format(fmt)
    done = None
    for i, batch in enumerate(batches):
        spark = batch.sparkSession
        if done is None:
            progress = _progress(spark, checkpoint)
            done = progress.done if progress else 0
        if i < done:
            continue
        _write_group(batch.withColumn(BATCH_COLUMN, F.lit(i).cast("bigint")), target, fmt, first=(i == 0))
        _record(spark, checkpoint, i + 1, -1, 0, "", "")


def read_batches(spark: SparkSession, target: str, fmt: str, schema) -> DataFrame:
    """Rows of a batched export without the batch folder column."""
    df = read_by_format(spark, fmt, target, schema)
    return df.drop(BATCH_COLUMN)
