"""Streaming jobs run over the tables of a dataset folder.

Each table file is read by a file stream source, so files landing in the
same place later would be picked up by the same job; here every job runs
with an available-now trigger and returns its result table once the
stream has drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horae.session import few_listing_tasks, scratch_path
from horae.streaming.jobs import READINGS, DayRows, HourlyState, hourly_stats_watermarked, ingest_csv

LINES_SCHEMA = "file_name string, line_no bigint, line string"
READINGS_SCHEMA = "column1 double, column2 double, column3 string, column4 timestamp_ntz"

# Input of a micro-batch whose rows are kept as state in the executors' memory. Small
# files share a batch, since each has fixed costs (its jobs, commits and state files).
STATE_BATCH_BYTES = 256 * 1024 * 1024


def _stream(spark: SparkSession, tables_dir: str, table: str, schema: str, batch_bytes: int | None = None) -> DataFrame:
    """The table's files as a file stream, with at most ``batch_bytes`` in a micro-batch.

    By default, a micro-batch takes all files that have landed. Jobs that keep tables by
    day work on whole days, so that each further batch would repeat the work on the
    days of those before it; their batches spill like any other job.

    A table may be one file or a folder of files. The source takes a single
    file only by a pattern, so the name is written as one that matches itself.
    """
    return spark.readStream.schema(schema).options(**{} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}).parquet(f"{tables_dir.rstrip('/')}/{table}.parque[t]")


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines ingested as a stream: parsed, cleaned, deduplicated across batches."""
    target = scratch_path(spark, "stream-csv-ingest")
    with few_listing_tasks(spark):
        query = ingest_csv(_stream(spark, tables_dir, "csv_lines", LINES_SCHEMA), target, scratch_path(spark, "stream-csv-ingest-ck"))
        query.awaitTermination()
    return DayRows(spark, target).read().select(*READINGS)


def _hourly_state(spark: SparkSession, tables_dir: str, enrich: bool) -> HourlyState:
    state = HourlyState(spark, scratch_path(spark, "stream-hourly"), enrich=enrich)
    with few_listing_tasks(spark):
        query = state.start(_stream(spark, tables_dir, "readings", READINGS_SCHEMA), scratch_path(spark, "stream-hourly-ck"))
        query.awaitTermination()
    return state


def stream_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics kept current over the readings stream."""
    return _hourly_state(spark, tables_dir, enrich=False).stats()


def stream_enrich_nearest_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-hour enrichment kept current over the readings stream."""
    return _hourly_state(spark, tables_dir, enrich=True).enriched()


def stream_hourly_stats_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics closed two hours after each hour ends."""
    target = scratch_path(spark, "stream-watermark")
    stats = hourly_stats_watermarked(_stream(spark, tables_dir, "readings", READINGS_SCHEMA, STATE_BATCH_BYTES), lateness="2 hours")
    writer = (
        stats.writeStream.format("parquet").option("path", target)
        .option("checkpointLocation", scratch_path(spark, "stream-watermark-ck"))
        .outputMode("append").trigger(availableNow=True)
    )
    with few_listing_tasks(spark):
        writer.start().awaitTermination()
        return spark.read.parquet(target)
