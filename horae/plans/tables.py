"""Loading the source tables of a dataset folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the
folder. Readers only declare the scan; Catalyst prunes columns and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horae.operators.cleaning import nan_as_null
from horae.session import spread


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    """Scan a table; with ``spread_out``, spread it over all cores when its
    files split into fewer tasks (for CPU-heavy per-row work)."""
    scan = spark.read.parquet(table_path(tables_dir, name))
    return spread(scan) if spread_out else scan


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table with NaN measures read as NULL."""
    return nan_as_null(read_table(spark, tables_dir, "readings"))


def read_raw_readings(spark: SparkSession, tables_dir: str, spread_out: bool = False) -> DataFrame:
    """The readings table exactly as stored (NaN kept)."""
    return read_table(spark, tables_dir, "readings", spread_out)
