"""Readers for readings held in a PostgreSQL-protocol database (e.g. Greenplum).

All reads go through Spark's JDBC source, so each partition opens its own
connection and fetches rows in ``fetchsize`` round trips. Credentials are
passed as connection properties and never embedded in the URL. Partitioned
reads take their bounds from the column's minimum and maximum; Spark adds
``OR column IS NULL`` to the first range, so NULL keys are read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horae.functions.columns import nan_to_null

DEFAULT_PARTITIONS = 10
DEFAULT_FETCH_SIZE = 1000
POSTGRES_DRIVER = "org.postgresql.Driver"


def jdbc_url(host: str, port: int | str, database: str, protocol: str = "postgresql") -> str:
    """``jdbc:<protocol>://host:port/database``, without credentials."""
    return f"jdbc:{protocol}://{host}:{port}/{database}"


def connection_properties(user: str, password: str, fetch_size: int = DEFAULT_FETCH_SIZE, driver: str = POSTGRES_DRIVER) -> dict:
    return {"user": user, "password": password, "fetchsize": str(fetch_size), "driver": driver, "preferTimestampNTZ": "true"}


def _query_table(query: str) -> str:
    return f"({query}) AS horae_query"


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict):
    """Minimum and maximum of ``column``, computed inside the database."""
    q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.jdbc(url, _query_table(q), properties=properties).first()
    return row["lo"], row["hi"]


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    properties: dict,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """The whole table read as ``num_partitions`` ranges of ``column``.

    Bounds come from the column's minimum and maximum; rows outside them
    (none, when the bounds are fresh) and rows with a NULL key fall into the
    first or last range, so every row is read exactly once.
    """
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None or hi is None or lo == hi:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=str(lo), upperBound=str(hi),
        numPartitions=num_partitions, properties=properties,
    )


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Run ``query`` inside the database and read its result.

    With a partition column the result is read as ranges of it, in
    parallel; the query text is wrapped as a derived table because Spark's
    ``query`` option does not combine with range partitioning.
    """
    table = _query_table(query)
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return read_table_ranges(spark, url, table, partition_column, properties, num_partitions)


def read_column(spark: SparkSession, url: str, table: str, column: str, properties: dict, partition_column: str | None = None) -> DataFrame:
    """One column of the table, NaN as NULL; Spark sends only that column in the SELECT list."""
    if partition_column:
        rows = read_table_ranges(spark, url, table, partition_column, properties)
    else:
        rows = spark.read.jdbc(url, table, properties=properties)
    if dict(rows.dtypes)[column] in ("float", "double"):
        return rows.select(nan_to_null(column).alias(column))
    return rows.select(column)


def read_batched(
    spark: SparkSession,
    host: str,
    port: int | str,
    database: str,
    user: str,
    password: str,
    table: str,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """The whole table through one connection, ``fetch_size`` rows per round trip."""
    url = jdbc_url(host, port, database)
    return spark.read.jdbc(url, table, properties=connection_properties(user, password, fetch_size))
