"""Whole jobs: read a source, clean or enrich, write files, return the written rows.

Library functions take DataFrames and target paths; the ``(spark,
tables_dir)`` wrappers at the bottom run them over a dataset folder and
write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horae.operators import cleaning as C
from horae.plans.pipeline import enrich_nearest_hour, hourly_stats_of
from horae.plans.reconciliation import export_readings, load_export
from horae.plans.tables import read_readings, read_table
from horae.session import ScratchSpace, scratch_path
from horae.sinks.batches import export_in_batches, read_batches
from horae.sinks.csv_load import load_csv_lines
from horae.sinks.files import read_csv, write_csv, write_parquet
from horae.sources import synthetic
from horae.sources.csv_records import records_from_lines

READINGS_SCHEMA = "column1 double, column2 double, column3 string, column4 timestamp_ntz"

# Database-style cleaning as one statement, to run where the data lives. A label that
# removing the digits leaves as it is holds none; databases differ in their regular expressions.
CLEAN_QUERY_TEMPLATE = """
SELECT DISTINCT
    column1,
    column2,
    CASE WHEN TRANSLATE(column3, '0123456789', '') = column3 THEN '' ELSE column3 END AS column3,
    column4
FROM {table}
WHERE column3 <> '' AND EXTRACT(HOUR FROM column4) NOT IN (1, 2)"""


def export_csv(rows: DataFrame, target: str) -> DataFrame:
    """Write rows as CSV (header, replaced on rerun) and return the written files read back."""
    write_csv(rows, target)
    return read_csv(rows.sparkSession, target, rows.schema)


def export_parquet(rows: DataFrame, target: str) -> DataFrame:
    """Write rows as a Parquet dataset (replaced on rerun) and return the dataset read back."""
    write_parquet(rows, target)
    return rows.sparkSession.read.parquet(target)


def _released(build, export, target: str, spark) -> DataFrame:
    """Run ``export(build(scratch), target)``, then drop the job's intermediates."""
    scratch = ScratchSpace(spark)
    try:
        return export(build(scratch), target)
    finally:
        scratch.release()


def enrich_to_csv(records: DataFrame, target: str) -> DataFrame:
    readings = C.nan_as_null(records.select("column1", "column2", "column3", "column4"))
    return _released(lambda s: enrich_nearest_hour(readings, scratch=s), export_csv, target, records.sparkSession)


def enrich_to_parquet(readings: DataFrame, target: str) -> DataFrame:
    return _released(lambda s: enrich_nearest_hour(readings, scratch=s), export_parquet, target, readings.sparkSession)


def clean_to_csv(records: DataFrame, target: str) -> DataFrame:
    return export_csv(C.clean(records.select("column1", "column2", "column3", "column4")), target)


def hourly_stats_to_parquet(readings: DataFrame, target: str) -> DataFrame:
    return _released(lambda s: hourly_stats_of(readings, scratch=s), export_parquet, target, readings.sparkSession)


STAGES = ("transform", "aggregate", "full")


def etl_job(readings: DataFrame, stage: str, fmt: str, uri: str) -> DataFrame:
    """Run one stage over readings and write it as ``fmt`` (csv or parquet) to ``uri``.

    ``transform`` writes the cleaned rows, ``aggregate`` the hourly
    statistics, ``full`` the nearest-hour enrichment. Returns the rows written.
    """
    from horae.sinks.files import check_format

    fmt = check_format(fmt)
    if stage == "transform":
        rows = C.clean(readings.select("column1", "column2", "column3", "column4"))
    elif stage == "aggregate":
        return _released(lambda s: hourly_stats_of(readings, scratch=s), _exporter(fmt), uri, readings.sparkSession)
    elif stage == "full":
        return _released(lambda s: enrich_nearest_hour(readings, scratch=s), _exporter(fmt), uri, readings.sparkSession)
    else:
        raise ValueError(f"unknown stage {stage!r}; choose transform, aggregate or full")
    return _exporter(fmt)(rows, uri)


def _exporter(fmt: str):
    return export_csv if fmt == "csv" else export_parquet


def query_to_csv(run_query, query: str, target: str) -> DataFrame:
    """Run ``query`` in the source engine (``run_query(text) -> DataFrame``) and write its result as CSV."""
    return export_csv(run_query(query), target)


# ------------------------------------------------- jobs over a dataset folder

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_from_lines(read_table(spark, tables_dir, "csv_lines", spread_out=True))


def csv_enrich_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-hour enrichment of the CSV records, written as CSV."""
    return enrich_to_csv(_records(spark, tables_dir), scratch_path(spark, "csv-enrich-export"))


def db_enrich_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-hour enrichment of the readings table, written as Parquet."""
    return enrich_to_parquet(read_readings(spark, tables_dir), scratch_path(spark, "db-enrich-export"))


def csv_clean_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-cleaned CSV records, written as CSV."""
    return clean_to_csv(_records(spark, tables_dir), scratch_path(spark, "csv-clean-export"))


def db_hourly_stats_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics of the readings table, written as Parquet."""
    return hourly_stats_to_parquet(read_readings(spark, tables_dir), scratch_path(spark, "db-hourly-stats-export"))


def export_cleaned_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean with one SQL statement run by the engine that holds the table, then write CSV.

    Here the engine is this Spark session over the readings table; with a
    database source the same text goes to ``horae.sources.jdbc.read_query``.
    """
    view = "readings_" + scratch_path(spark, "v").rsplit("-", 1)[-1]
    read_readings(spark, tables_dir).createOrReplaceTempView(view)
    try:
        return query_to_csv(spark.sql, CLEAN_QUERY_TEMPLATE.format(table=view), scratch_path(spark, "export-cleaned-query"))
    finally:
        spark.catalog.dropTempView(view)


def csv_load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV lines into a typed table; returned are the lines set aside, with the reason."""
    lines = read_table(spark, tables_dir, "csv_lines", spread_out=True)
    return load_csv_lines(lines, scratch_path(spark, "csv-load")).quarantine


def generate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random CSV export as large as the readings table, for trial runs, loaded again."""
    target = scratch_path(spark, "generated-export")
    size = read_table(spark, tables_dir, "readings").count()
    export_readings(synthetic.inject_duplicates(synthetic.generate_readings(spark, size)), target)
    return load_export(spark, target)


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table written as CSV and read back."""
    target = scratch_path(spark, "sink-csv")
    write_csv(read_table(spark, tables_dir, "readings"), target)
    return read_csv(spark, target, READINGS_SCHEMA)


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table written as Parquet and read back."""
    target = scratch_path(spark, "sink-parquet")
    write_parquet(read_table(spark, tables_dir, "readings"), target)
    return spark.read.parquet(target)


def sink_by_format(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The readings table written in a chosen format and read back."""
    from horae.sinks.files import read_by_format, write_by_format

    target = scratch_path(spark, f"sink-{fmt}")
    write_by_format(read_table(spark, tables_dir, "readings"), fmt, target)
    return read_by_format(spark, fmt, target, READINGS_SCHEMA)


def _batched(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    target = scratch_path(spark, f"batched-{fmt}")
    checkpoint = scratch_path(spark, f"batched-{fmt}-progress")
    export_in_batches(read_table(spark, tables_dir, "readings"), target, fmt, checkpoint, batch_rows=1000)
    return read_batches(spark, target, fmt, READINGS_SCHEMA)


def batched_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table copied batch by batch into CSV folders, read back."""
    return _batched(spark, tables_dir, "csv")


def batched_parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table copied batch by batch into Parquet folders, read back."""
    return _batched(spark, tables_dir, "parquet")


def profile_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram job over the CSV column1."""
    from horae.plans.csv_queries import profile_histogram

    return profile_histogram(spark, tables_dir)


def profile_moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments job over the CSV column1."""
    from horae.plans.csv_queries import profile_moments

    return profile_moments(spark, tables_dir)


def profile_ci_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """t interval job for the mean of the CSV column2."""
    from horae.plans.csv_queries import profile_ci

    return profile_ci(spark, tables_dir, percent=95.0, method="t")


def profile_ci_bootstrap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile interval job with the percentile bootstrap (1,000 replicates)."""
    from horae.plans.csv_queries import profile_ci

    return profile_ci(spark, tables_dir, percent=95.0, method="bootstrap")

