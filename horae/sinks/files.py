"""Writers for CSV and Parquet on any Hadoop-compatible path.

CSV output keeps labels exactly: no trimming of leading or trailing white
space, quoted empty strings, full microsecond times. Writers replace the
target; single-file CSV output is an explicit opt-in because it funnels the
whole table through one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FORMATS = ("parquet", "csv")

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "timestampNTZFormat": CSV_TIME_FORMAT,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIME_FORMAT,
    # What stands for a field without text. Any text but '' keeps quoted empty labels from being NULL.
    "nullValue": "\u0000",
    # A quoted label may hold line breaks.
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """CSV with a header row and no index column; replaces ``path`` by default."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``write_csv`` with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def check_format(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; choose parquet or csv")
    return fmt


def write_by_format(df: DataFrame, fmt: str, uri: str) -> None:
    """Write Parquet or CSV to any Hadoop URI (file, HDFS, object store).

    The format is checked before anything is written.
    """
    fmt = check_format(fmt)
    if fmt == "csv":
        write_csv(df, uri)
    else:
        write_parquet(df, uri)


def read_by_format(spark: SparkSession, fmt: str, uri: str, schema) -> DataFrame:
    fmt = check_format(fmt)
    if fmt == "csv":
        return read_csv(spark, uri, schema)
    return spark.read.schema(schema).parquet(uri)


def versions(spark: SparkSession, pattern: str) -> list[int]:
    """The numbers of the ``version=<n>`` folders in all paths that fit a pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [int(re.search(r"/version=(\d+)", status.getPath().toString()).group(1)) for status in found or []]
