"""The enriched readings as a stored dataset, brought up to date by new arrivals.

The dataset lies in one folder for each day. Adding readings reads the days that they
can change and their neighbours, and writes only the days that did change, to
new folders. A list of all days' folders then replaces the one before. A reader so sees the dataset
before or after a run, and a run that was stopped can be repeated. Folders that
the newest list doesn't name may be removed when no reader needs them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.functions.columns import floor_hour
from horae.operators import cleaning as C
from horae.operators import hourly as H
from horae.plans.tables import read_table
from horae.session import ScratchSpace, materialize, scratch_path
from horae.sinks.files import versions

NO_DAY = "none"
ONE_DAY = dt.timedelta(days=1)


def day_name(time: str = "column4"):
    return F.coalesce(F.to_date(time).cast("string"), F.lit(NO_DAY))


def day_folders(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder of each stored day, from the newest complete list."""
    newest = max(versions(spark, f"{target}/list/version=*/_SUCCESS"), default=None)
    if newest is None:
        return {}
    return {r.day: r.folder for r in spark.read.schema("day string, folder string").json(f"{target}/list/version={newest}").collect()}


def replace_list(spark: SparkSession, target: str, folders: dict[str, str]) -> None:
    version = max(versions(spark, f"{target}/list/version=*"), default=0) + 1
    spark.createDataFrame(sorted(folders.items()), "day string, folder string").coalesce(1).write.json(f"{target}/list/version={version}")


def read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    statistics = [f"{name} {'bigint' if name == 'unique_values_count' else 'double'}" for name in H.STAT_COLUMNS]
    schema = ", ".join(["column1 double, column2 double, column3 string, column4 timestamp_ntz, base_hour timestamp_ntz, adjusted_hour timestamp_ntz, hour timestamp_ntz", *statistics])
    # Without folders, known to be empty when planned, so that joins with it cost nothing.
    return spark.read.schema(schema).parquet(*folders) if folders else spark.read.schema(schema).parquet().where(F.lit(False))


def read_enriched(spark: SparkSession, target: str, days: set[str] | None = None) -> DataFrame:
    """The stored dataset, or some of its days. Only their folders are read."""
    return read_folders(spark, [folder for day, folder in day_folders(spark, target).items() if days is None or day in days])


def neighbours(days: set[str], step: dt.timedelta) -> set[str]:
    return days | {str(dt.date.fromisoformat(day) + step) for day in days if day != NO_DAY}


def rows_by_hour(rows: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, dict[str, int]]:
    """How many rows each hour has, as a small table, and the most that an hour of each day has."""
    hours = rows.groupBy(day_name().alias("day"), floor_hour("column4").alias("changed_hour")).agg(F.count("*").alias("rows_new"))
    hours = scratch.materialize(hours, "hours")
    return hours, dict(hours.groupBy("day").agg(F.max("rows_new")).collect())


def count_changes(known: DataFrame, hours: DataFrame) -> DataFrame:
    """``rows_total``, ``rows_new`` and ``rows_revised`` of each day, from its enriched rows of before and the new rows' ``hours``."""
    none, revised = F.lit(0).alias("rows_new"), F.col("changed_hour").isNotNull().cast("int").alias("rows_revised")
    known = known.join(hours.select("changed_hour"), F.col("hour") == F.col("changed_hour"), "left").select(day_name().alias("day"), F.lit(1).alias("rows_total"), none, revised)
    added = hours.select("day", F.col("rows_new").alias("rows_total"), "rows_new", F.lit(0).alias("rows_revised"))
    return known.unionByName(added).groupBy("day").agg(*[F.sum(name).alias(name) for name in ("rows_total", "rows_new", "rows_revised")])


def add_readings(readings: DataFrame, target: str) -> DataFrame:
    """Add readings to the dataset in ``target``, which afterwards is as if made from all readings at once.

    Returns each changed day (NULL for rows without a time) with ``rows_total``, ``rows_new`` and
    ``rows_revised``: rows whose statistics come from an hour that got new rows. Readings
    already stored change nothing. Run one call for a target at a time.
    """
    spark, scratch = readings.sparkSession, ScratchSpace(readings.sparkSession)
    folders = day_folders(spark, target)
    stored = lambda days: read_folders(spark, [folders[day] for day in sorted(folders.keys() & days)]).select(*C.READING_COLUMNS)
    try:
        new = scratch.materialize(C.clean(readings.select(*C.READING_COLUMNS)), "fresh")
        hours, most = rows_by_hour(new, scratch)
        if folders.keys() & most:
            known = stored(most.keys())
            same = [new[c].eqNullSafe(known[c]) for c in C.READING_COLUMNS]
            new = scratch.materialize(new.join(known, same, "left_anti"), "new")
            hours, most = rows_by_hour(new, scratch)
        # The last half hour of a day takes its statistics from the next day.
        reached = neighbours(set(most), -ONE_DAY)
        beside = stored(neighbours(reached, ONE_DAY))
        stats, count = H.materialized_stats(H.hourly_stats(beside.unionByName(new), row_bound=beside.count() + max(most.values(), default=0)))
        report = count_changes(H.join_nearest_fallback(stored(reached), stats, count), hours)
        report = materialize(report.where("rows_new + rows_revised > 0"), "changed-days")
        changed = {r.day for r in report.select("day").collect()}
        if changed:
            run = f"{target}/run={uuid.uuid4().hex}"
            enriched = H.join_nearest_fallback(stored(changed).unionByName(new), stats, count).withColumn("day", day_name())
            # Few files for each day. Spark spreads a day that is too large for one task.
            enriched.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(run)
            replace_list(spark, target, folders | {day: f"{run}/day={day}" for day in changed})
    finally:
        scratch.release()
    return report.withColumn("day", F.when(F.col("day") != NO_DAY, F.col("day")).cast("date"))


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days of the enriched feed that its newest day of arrivals changes, after bringing them up to date."""
    feed = C.nan_as_null(read_table(spark, tables_dir, "readings_feed"))
    newest = feed.agg(F.max(F.to_date("arrived_at"))).first()[0]
    late, target = F.to_date("arrived_at") == F.lit(newest), scratch_path(spark, "enriched-feed")
    add_readings(feed.where(~late), target)
    return add_readings(feed.where(late), target)
