"""Does a CSV export hold the table that it was made from?

Readings are exported, loaded again as any export is, and compared with their source
by content. What the format can't carry shows as rows that one side has more often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.functions.columns import MISSING_TOKENS, format_colon_timestamp
from horae.plans.readings_sql import READINGS_CTE
from horae.plans.tables import read_readings
from horae.session import scratch_path
from horae.sinks.files import read_csv, write_csv
from horae.sources.csv_records import FIELDS, type_fields


def export_readings(readings: DataFrame, target: str) -> None:
    """Write readings as CSV: a header, one record each, colon-fraction times, and nothing for NULL. Replaces ``target``."""
    write_csv(readings.select("column1", "column2", "column3", format_colon_timestamp("column4").alias("column4")), target)


def load_export(spark: SparkSession, target: str) -> DataFrame:
    """The exported records, typed like those of any CSV export. Labels may hold line breaks, so each file is one task."""
    return type_fields(read_csv(spark, target, ", ".join(f"{name} string" for name in FIELDS))).select(*FIELDS)


def differing_counts(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, with ``rows_source`` and ``rows_loaded``.

    NULLs are equal. Each side is counted within its tasks first, so that a row with many copies isn't gathered.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = source.select("*", one.alias("s"), none.alias("l")).unionByName(loaded.select("*", none.alias("s"), one.alias("l")))
    counts = both.groupBy(*source.columns).agg(F.sum("s").alias("rows_source"), F.sum("l").alias("rows_loaded"))
    return counts.where("rows_source != rows_loaded")


def reconcile_export(readings: DataFrame, target: str) -> DataFrame:
    """Export readings to ``target``, load them again, and return what differs."""
    readings = readings.select(*FIELDS)
    export_readings(readings, target)
    return differing_counts(readings, load_export(readings.sparkSession, target))


def export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that the table's CSV export holds more or less often than the table."""
    return reconcile_export(read_readings(spark, tables_dir), scratch_path(spark, "reconciled-export"))


# What the format is known to change, applied to the table itself.
EXPORT_RECONCILIATION_SQL = f"""WITH {READINGS_CTE},
l AS (SELECT CASE WHEN NOT isinf(column1) THEN column1 END AS column1, CASE WHEN NOT isinf(column2) THEN column2 END AS column2,
             CASE WHEN column3 NOT IN ({", ".join(f"'{token}'" for token in MISSING_TOKENS)}) THEN column3 END AS column3,
             date_trunc('milliseconds', column4) AS column4 FROM r),
b AS (SELECT *, 1 AS s, 0 AS l FROM r UNION ALL SELECT *, 0, 1 FROM l)
SELECT column1, column2, column3, column4, sum(s)::BIGINT AS rows_source, sum(l)::BIGINT AS rows_loaded FROM b GROUP BY ALL HAVING sum(s) <> sum(l)"""
