"""Load CSV exports into a typed table, and set records aside that loading would damage.

Each load is one job that writes both tables, as two folders of a new version of
the target. A version counts once its job has committed, so a reader, or a run
after a stopped one, sees both tables of one load and never a mix. Versions before
the newest stay for readers that are still at work; remove them when none is left.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.sinks.files import versions
from horae.sources.csv_records import judged_records

STATE = "state"
LOADED, QUARANTINED = "loaded", "quarantined"


class LoadedCsv(NamedTuple):
    records: DataFrame
    quarantine: DataFrame


def load_csv_lines(lines: DataFrame, target: str) -> LoadedCsv:
    """Replace the tables in ``target`` by the records of ``lines`` and return both.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. Every record is in exactly one
    of the two tables. Run one load of a target at a time.
    """
    spark = lines.sparkSession
    version = max(versions(spark, f"{target}/version=*"), default=0) + 1
    state = F.when(F.col("reason").isNull(), LOADED).otherwise(QUARANTINED)
    # The line is only kept where the typed values don't replace it.
    rows = judged_records(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).withColumn(STATE, state)
    rows.write.partitionBy(STATE).parquet(f"{target}/version={version}")
    return read_loaded(spark, target)


LOAD_SCHEMA = (
    "file_name string, line_no bigint, column1 double, column2 double, column3 string, column4 timestamp_ntz, "
    f"line string, reason string, {STATE} string"
)


def read_loaded(spark: SparkSession, target: str) -> LoadedCsv:
    """The typed records and the quarantined lines of the newest finished load."""
    newest = max(versions(spark, f"{target}/version=*/_SUCCESS"), default=None)
    if newest is None:
        raise FileNotFoundError(f"no finished load in {target}")
    rows = spark.read.schema(LOAD_SCHEMA).parquet(f"{target}/version={newest}")
    return LoadedCsv(
        rows.where(F.col(STATE) == LOADED).drop("line", "reason", STATE),
        rows.where(F.col(STATE) == QUARANTINED).select("file_name", "line_no", "line", "reason"),
    )
