"""Structured Streaming versions of the readings jobs.

* ``DayRows``: a table of cleaned, distinct rows, partitioned by day. Each
  micro-batch is cleaned, anti-joined with the stored rows of only the days it
  touches and appended under its own batch id. Only the folders of those days
  are listed, and each gets few files. The table is its own memory of
  what was seen, so that no state store grows with it, and a replayed batch
  rewrites the same folders (no doubles).
* ``ingest_csv``: CSV line files as they land -> typed records -> ``DayRows``.
* ``HourlyState``: a ``foreachBatch`` job that keeps ``DayRows`` and recomputes
  the hourly statistics of exactly the days a micro-batch touches, written with
  dynamic partition overwrite. Late rows therefore update their hours.
  With ``enrich`` on, the enriched rows of the touched days and of the days
  before them (whose last half hour uses the next day's first hour) are
  rewritten too.
* ``hourly_stats_watermarked``: hourly statistics that close each hour
  after a lateness allowance (event-time watermark); later rows are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from horae.functions.columns import floor_hour
from horae.operators import cleaning as C
from horae.operators import hourly as H
from horae.session import ScratchSpace, few_listing_tasks, setting
from horae.sources.csv_records import records_from_lines

READINGS = ("column1", "column2", "column3", "column4")
NULL_DAY = "__null__"
TASKS_PER_HOUR = 8


# Declared, since day keys of a batch without missing times would be read as dates.
ROWS_SCHEMA = "column1 double, column2 double, column3 string, column4 timestamp_ntz, day_key string, batch_id bigint"
STATS_SCHEMA = (
    "hour timestamp_ntz, unique_values_count bigint, mean_column1 double, median_column1 double, "
    "mean_column2 double, median_column2 double, day_key string"
)


def _day_key(c):
    """Partition value of a time's day: its date text, or a marker for rows without a time."""
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(NULL_DAY))


def _days_beside(keys: Iterable[str], step: int) -> set[str]:
    """Day keys ``step`` days after those in ``keys``, as far as the calendar goes."""
    days = {date.fromisoformat(k).toordinal() + step for k in keys if k != NULL_DAY}
    return {str(date.fromordinal(n)) for n in days if 1 <= n <= date.max.toordinal()}


def _read_days(spark: SparkSession, path: str, column: str, schema: str, keys: Iterable[str] | None = None) -> DataFrame:
    """Stored rows whose partition ``column`` is in ``keys`` (default: all rows); none where nothing is stored.

    The folders are named by a pattern, so that no others are listed and days without rows do no harm.
    """
    folders = path if keys is None else f"{path}/{column}={{{','.join(sorted(keys))}}}"
    try:
        with few_listing_tasks(spark):
            return spark.read.schema(schema).option("basePath", path).parquet(folders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Known to be empty when planned, so that joins with it cost nothing.
        return spark.read.schema(schema).parquet().where(F.lit(False))


def _by_day(rows: DataFrame, column: str) -> DataFrame:
    """Bring the rows of a day together, else each task would add a file to each day.

    Spark still spreads a day that is too large for one task.
    """
    return rows.hint("rebalance", F.col(column))


def _replace_days(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` partitioned by ``columns``, replacing the partitions that they fall into."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _largest_hours(rows: DataFrame) -> dict[str, int]:
    """The day keys of ``rows``, each with the number of rows in its largest hour."""
    hours = rows.groupBy("day_key", F.hour("column4")).agg(F.count("*").alias("n"))
    return dict(hours.groupBy("day_key").agg(F.max("n")).collect())


class DayRows:
    """Cleaned, distinct readings in a table partitioned by day key and batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Stored rows of the days ``keys`` (default: all) with their partition columns; none before the first batch."""
        return _read_days(self.spark, self.path, "day_key", ROWS_SCHEMA, keys)

    def append(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        """Add the rows of ``batch`` that earlier batches didn't bring.

        Returns the day keys that it touches, each with the most rows that the batch has for an hour of that day.
        """
        fresh = C.clean(batch.select(*READINGS)).withColumn("day_key", _day_key(F.col("column4")))
        if batch_id == 0:  # nothing came earlier
            # Streams turn adaptive execution off, which spreads large days over tasks.
            with setting(batch.sparkSession, "spark.sql.adaptive.enabled", True):
                self._write(fresh, batch_id)
            return _largest_hours(self.read().where(F.col("batch_id") == batch_id))
        scratch = ScratchSpace(self.spark)
        try:
            fresh = scratch.materialize(fresh, "batch-rows")
            largest = _largest_hours(fresh)
            if largest:
                stored = self.read(largest).where(F.col("batch_id") < batch_id)
                same = reduce(
                    lambda a, b: a & b,
                    [fresh[c].eqNullSafe(stored[c]) for c in READINGS] + [fresh["day_key"] == stored["day_key"]],
                )
                self._write(fresh.join(stored, same, "left_anti"), batch_id)
        finally:
            scratch.release()
        return largest

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        _replace_days(_by_day(rows.withColumn("batch_id", F.lit(batch_id)), "day_key"), self.path, "day_key", "batch_id")


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_csv(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the CSV ingest stream; ``lines`` is a streaming (file_name, line_no, line) source.

    ``target`` becomes a table as of :class:`DayRows`.
    """
    rows = DayRows(lines.sparkSession, target)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows.append(batch, batch_id)

    return _start(records_from_lines(lines), process, checkpoint, available_now)


class HourlyState:
    """Incremental hourly statistics (and optionally enrichment) over a readings stream.

    ``root`` holds three tables: ``rows`` (as of :class:`DayRows`), ``stats``
    (one row per hour, partitioned by day key) and ``enriched`` (partitioned by
    the day key of the base hour).
    """

    def __init__(self, spark: SparkSession, root: str, enrich: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.enrich = enrich
        self.rows = DayRows(spark, f"{self.root}/rows")

    @property
    def stats_path(self):
        return f"{self.root}/stats"

    @property
    def enriched_path(self):
        return f"{self.root}/enriched"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        largest = self.rows.append(batch, batch_id)
        if not largest:
            return
        timed = [k for k in largest if k != NULL_DAY]
        if timed:
            touched = self.rows.read(timed)
            earlier = touched.where(F.col("batch_id") != batch_id).count()
            stats = H.hourly_stats(touched.select(*READINGS), row_bound=earlier + max(largest[k] for k in timed))
            # Few rows but a file for each day, so all cores open files.
            stats = stats.withColumn("day_key", _day_key(F.col("hour"))).repartition(self.spark.sparkContext.defaultParallelism, "day_key")
            _replace_days(stats, self.stats_path, "day_key")
        if self.enrich:
            self._enrich(list(largest))

    def _enrich(self, keys: list[str]) -> None:
        base_keys = set(keys) | _days_beside(keys, -1)
        days = base_keys | _days_beside(base_keys, 1)
        stats = _read_days(self.spark, self.stats_path, "day_key", STATS_SCHEMA, days).drop("day_key")
        out = H.join_nearest_fallback(self.rows.read(base_keys).select(*READINGS), stats, 24 * len(days))
        out = out.withColumn("base_key", _day_key(F.col("base_hour")))
        # Each stored file holds one day, so the rows needn't be brought together again.
        _replace_days(out, self.enriched_path, "base_key")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _start(stream, self.process, checkpoint, available_now)

    def stats(self) -> DataFrame:
        return _read_days(self.spark, self.stats_path, "day_key", STATS_SCHEMA).select("hour", *H.STAT_COLUMNS)

    def enriched(self) -> DataFrame:
        cols = ["column1", "column2", "column3", "column4", "base_hour", "adjusted_hour", "hour", *H.STAT_COLUMNS]
        with few_listing_tasks(self.spark):
            return self.spark.read.parquet(self.enriched_path).select(*cols)


def hourly_stats_watermarked(readings: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Streaming hourly statistics closed ``lateness`` after the hour ends.

    Rows are cleaned per row, repeats within the lateness allowance are
    dropped, and rows arriving after their hour closed are ignored. Distinct
    counts and medians are approximate (2% and 1e-4 rank error) because a
    streaming aggregation keeps bounded state per open hour.
    """
    rows = C.clean_keep_duplicates(readings.select(*READINGS)).where(F.col("column4").isNotNull())
    # Watermarks need a zoned timestamp: read the zone-free time as UTC.
    t = F.col("column4")
    event = F.make_timestamp_ltz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.date_part(F.lit("SECOND"), t), F.lit("UTC")
    )
    rows = rows.withColumn("_event", event).withColumn("hour", floor_hour("column4"))
    rows = rows.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(list(READINGS))
    # Rows lie by their values here, so each task would send sketches for nearly every hour,
    # and a sketch outweighs many rows. A few tasks for each hour send far fewer of them.
    rows = rows.repartition("hour", F.pmod(F.xxhash64(*READINGS), F.lit(TASKS_PER_HOUR)))
    grouped = rows.groupBy(F.window("_event", "1 hour").alias("w"), "hour").agg(
        F.approx_count_distinct("column3", 0.02).cast("bigint").alias("unique_values_count"),
        F.avg("column1").alias("mean_column1"),
        F.percentile_approx("column1", 0.5, 10000).cast("double").alias("median_column1"),
        F.avg("column2").alias("mean_column2"),
        F.percentile_approx("column2", 0.5, 10000).cast("double").alias("median_column2"),
    )
    return grouped.select("hour", *H.STAT_COLUMNS)
