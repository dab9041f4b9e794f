"""Queries over the readings table of a dataset folder.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
(statistics tables are checkpointed on the way so their size is known
before they are broadcast). Each ``*_SQL`` constant states the same result
as a DuckDB statement over a view named ``readings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.functions import columns as X
from horae.operators import cleaning as C
from horae.operators import hourly as H
from horae.operators import lateness as L
from horae.operators import outliers
from horae.plans.readings_sql import (
    BASE_HOUR,
    CLEAN_CTE,
    CLEAN_KEEP_CTE,
    CLEAN_SQL_DEDUP_FIRST_CTE,
    HAS_ASCII_DIGIT,
    HAS_DIGIT,
    IS_BLANK,
    NEAREST_HOUR,
    NOT_EXCLUDED_HOUR,
    READINGS_CTE,
    SQL_STATS_CTE,
    STATS_CTE,
    pick_stats,
)
from horae.plans.tables import read_raw_readings, read_readings, read_table
from horae.session import materialize

READINGS = ("column1", "column2", "column3", "column4")


# ---------------------------------------------------------------- row filters

def drop_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose label is not NULL, empty or white space only."""
    return C.drop_blank(read_readings(spark, tables_dir))


DROP_BLANK_SQL = f"WITH {READINGS_CTE} SELECT * FROM r WHERE NOT ({IS_BLANK})"


def drop_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose label is neither NULL nor ''; white-space labels stay."""
    return C.drop_empty(read_readings(spark, tables_dir))


DROP_EMPTY_SQL = f"WITH {READINGS_CTE} SELECT * FROM r WHERE column3 IS NOT NULL AND column3 <> ''"


def exclude_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside 01:00-02:59; rows without a time stay."""
    return C.exclude_hours(read_readings(spark, tables_dir), keep_null_times=True)


EXCLUDE_HOURS_SQL = f"WITH {READINGS_CTE} SELECT * FROM r WHERE {NOT_EXCLUDED_HOUR}"


def exclude_hours_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a time outside 01:00-02:59; rows without a time go."""
    return C.exclude_hours(read_readings(spark, tables_dir), keep_null_times=False)


EXCLUDE_HOURS_SQL_SQL = (
    f"WITH {READINGS_CTE} SELECT * FROM r WHERE column4 IS NOT NULL AND hour(column4) NOT IN (1, 2)"
)


def blank_without_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading, its label set to '' unless it holds a Unicode digit."""
    return C.blank_without_digit(read_readings(spark, tables_dir))


BLANK_WITHOUT_DIGIT_SQL = f"""WITH {READINGS_CTE}
SELECT column1, column2, CASE WHEN {HAS_DIGIT} THEN column3 ELSE '' END AS column3, column4 FROM r"""


# ------------------------------------------------------------------ cleaning

def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings after the default cleaning, repeated rows removed."""
    return C.clean(read_readings(spark, tables_dir))


CLEAN_SQL = f"WITH {READINGS_CTE}, {CLEAN_CTE} SELECT * FROM c"


def clean_keep_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings after the default cleaning, with their multiplicity."""
    return C.clean_keep_duplicates(read_readings(spark, tables_dir))


CLEAN_KEEP_DUPLICATES_SQL = f"WITH {READINGS_CTE}, {CLEAN_KEEP_CTE} SELECT * FROM ck"


def clean_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-cleaned distinct readings with their hour attached."""
    return C.clean_by_hour(read_readings(spark, tables_dir))


CLEAN_BY_HOUR_SQL = f"WITH {READINGS_CTE}, {CLEAN_CTE} SELECT *, date_trunc('hour', column4) AS hour FROM c"


def clean_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings after the database-style cleaning, then distinct."""
    return C.clean_sql(read_readings(spark, tables_dir))


CLEAN_SQL_SQL = f"""WITH {READINGS_CTE}
SELECT DISTINCT column1, column2, CASE WHEN {HAS_ASCII_DIGIT} THEN column3 ELSE '' END AS column3, column4
FROM r
WHERE column3 IS NOT NULL AND column3 <> '' AND column4 IS NOT NULL AND hour(column4) NOT IN (1, 2)"""


def clean_sql_dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database-style cleaning of the distinct raw readings; later repeats stay."""
    return C.clean_sql_dedup_first(read_readings(spark, tables_dir))


CLEAN_SQL_DEDUP_FIRST_SQL = f"WITH {READINGS_CTE}, {CLEAN_SQL_DEDUP_FIRST_CTE} SELECT * FROM t"


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings, NULLs comparing equal."""
    return C.dedup_rows(read_readings(spark, tables_dir))


DEDUP_ROWS_SQL = f"WITH {READINGS_CTE} SELECT DISTINCT * FROM r"


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting what each default cleaning step removes or changes."""
    return C.cleaning_audit(read_readings(spark, tables_dir))


CLEANING_AUDIT_SQL = f"""WITH {READINGS_CTE},
f AS (SELECT *, {IS_BLANK} AS blank,
             coalesce(hour(column4) IN (1, 2), false) AS excluded,
             NOT {HAS_DIGIT} AS no_digit FROM r),
{CLEAN_CTE}
SELECT count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE blank)::BIGINT AS blank_dropped,
       count(*) FILTER (WHERE NOT blank AND excluded)::BIGINT AS hour_dropped,
       count(*) FILTER (WHERE NOT blank AND NOT excluded AND no_digit)::BIGINT AS label_blanked,
       (count(*) FILTER (WHERE NOT blank AND NOT excluded) - (SELECT count(*) FROM c))::BIGINT AS repeats_dropped,
       (SELECT count(*) FROM c)::BIGINT AS rows_out
FROM f"""


# ---------------------------------------------------------- hourly statistics

def _clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows written once to the checkpoint folder, for queries that read them several times."""
    return materialize(C.clean(read_readings(spark, tables_dir)), "clean-rows")


def hourly_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels per hour of cleaned readings.

    A distinct count ignores how often a row repeats, so the full-row dedup
    of the cleaning is skipped: one shuffle of (hour, label) pairs fewer.
    """
    rows = H.with_hour(C.clean_keep_duplicates(read_readings(spark, tables_dir))).where(F.col("hour").isNotNull())
    return H.distinct_label_counts(rows)


HOURLY_DISTINCT_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE}
SELECT date_trunc('hour', column4) AS hour, count(DISTINCT column3) AS unique_values_count
FROM c WHERE column4 IS NOT NULL GROUP BY 1"""


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per hour of cleaned readings."""
    rows = H.with_hour(C.clean(read_readings(spark, tables_dir))).where(F.col("hour").isNotNull())
    return rows.groupBy("hour").agg(F.avg("column1").alias("mean_column1"), F.avg("column2").alias("mean_column2"))


HOURLY_MEAN_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE}
SELECT date_trunc('hour', column4) AS hour, avg(column1) AS mean_column1, avg(column2) AS mean_column2
FROM c WHERE column4 IS NOT NULL GROUP BY 1"""


def hourly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated median of each measure per hour of cleaned readings."""
    clean_rows = _clean_rows(spark, tables_dir)
    rows = H.with_hour(clean_rows).where(F.col("hour").isNotNull())
    stats = H.hourly_table(rows, row_bound=clean_rows.count())
    return stats.select("hour", "median_column1", "median_column2")


HOURLY_MEDIAN_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE}
SELECT date_trunc('hour', column4) AS hour, median(column1) AS median_column1, median(column2) AS median_column2
FROM c WHERE column4 IS NOT NULL GROUP BY 1"""


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels, means and exact medians per hour of cleaned readings."""
    from horae.plans.pipeline import hourly_stats_of

    return hourly_stats_of(read_readings(spark, tables_dir))


HOURLY_STATS_SQL = f"WITH {READINGS_CTE}, {CLEAN_CTE}, {STATS_CTE} SELECT * FROM s"


def hourly_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics with sketch-based distinct counts and medians."""
    return H.hourly_stats_approx(C.clean(read_readings(spark, tables_dir)))


def hourly_stats_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_readings(spark, tables_dir)
    # A Parquet row count comes from file footers, so the size bound is cheap.
    return H.hourly_stats_sql(raw, row_bound=raw.count())


HOURLY_STATS_SQL_SQL = f"""WITH {READINGS_CTE}
SELECT date_trunc('hour', column4) AS hour_column4,
       count(DISTINCT column3) AS unique_column3_count,
       avg(column1) AS mean_column1, avg(column2) AS mean_column2,
       median(column1) AS median_column1, median(column2) AS median_column2
FROM r GROUP BY 1 ORDER BY 1 NULLS LAST"""


# --------------------------------------------------------------------- joins

def _rows_and_stats(spark: SparkSession, tables_dir: str):
    rows = _clean_rows(spark, tables_dir)
    stats, n = H.materialized_stats(H.hourly_stats(rows, row_bound=rows.count()))
    return rows, stats, n


def join_floor_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned reading with the statistics of its own hour."""
    return H.join_floor_hour(*_rows_and_stats(spark, tables_dir))


_READ_C = "c.column1, c.column2, c.column3, c.column4"

JOIN_FLOOR_HOUR_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE}, {STATS_CTE}
SELECT {_READ_C}, o.hour, o.unique_values_count, o.mean_column1, o.median_column1, o.mean_column2, o.median_column2
FROM c LEFT JOIN s o ON o.hour = {BASE_HOUR}"""


def join_nearest_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned reading with the statistics of its nearest hour, NULL when absent."""
    return H.join_nearest_hour(*_rows_and_stats(spark, tables_dir))


JOIN_NEAREST_HOUR_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE}, {STATS_CTE}
SELECT {_READ_C}, n.hour, n.unique_values_count, n.mean_column1, n.median_column1, n.mean_column2, n.median_column2
FROM c LEFT JOIN s n ON n.hour = {NEAREST_HOUR}"""


def join_nearest_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-hour statistics, falling back to the own hour when the nearest has no column1 mean."""
    return H.join_nearest_fallback(*_rows_and_stats(spark, tables_dir))


JOIN_NEAREST_FALLBACK_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE}, {STATS_CTE}
SELECT {_READ_C}, {BASE_HOUR} AS base_hour, {NEAREST_HOUR} AS adjusted_hour,
       {pick_stats("n.mean_column1 IS NOT NULL", "n", "o")}
FROM c LEFT JOIN s n ON n.hour = {NEAREST_HOUR} LEFT JOIN s o ON o.hour = {BASE_HOUR}"""


def join_nearest_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-hour statistics when that hour has a row, else the own hour's."""
    return H.join_nearest_existing(*_rows_and_stats(spark, tables_dir))


JOIN_NEAREST_EXISTING_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE}, {STATS_CTE}
SELECT {_READ_C}, CASE WHEN n.hour IS NOT NULL THEN n.hour ELSE o.hour END AS join_hour,
       {pick_stats("n.hour IS NOT NULL", "n", "o")}
FROM c LEFT JOIN s n ON n.hour = {NEAREST_HOUR} LEFT JOIN s o ON o.hour = {BASE_HOUR}"""


def join_nearest_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-hour statistics with each missing statistic filled from the own hour."""
    return H.join_nearest_fill(*_rows_and_stats(spark, tables_dir))


JOIN_NEAREST_FILL_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE}, {STATS_CTE}
SELECT {_READ_C}, {BASE_HOUR} AS base_hour, {NEAREST_HOUR} AS adjusted_hour, n.hour AS hour,
       coalesce(n.unique_values_count, o.unique_values_count) AS unique_values_count,
       coalesce(n.mean_column1, o.mean_column1) AS mean_column1,
       coalesce(n.median_column1, o.median_column1) AS median_column1,
       coalesce(n.mean_column2, o.mean_column2) AS mean_column2,
       coalesce(n.median_column2, o.median_column2) AS median_column2
FROM c LEFT JOIN s n ON n.hour = {NEAREST_HOUR} LEFT JOIN s o ON o.hour = {BASE_HOUR}"""


def hourly_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings whose measure lies far from the median of its hour."""
    return outliers.hourly_outliers(_clean_rows(spark, tables_dir))


HOURLY_OUTLIERS_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE},
v AS (SELECT 'column1' AS "column", column1 AS value, column3, column4, date_trunc('hour', column4) AS hour FROM c
      UNION ALL SELECT 'column2', column2, column3, column4, date_trunc('hour', column4) FROM c),
m AS (SELECT *, median(value) OVER (PARTITION BY "column", hour) AS median FROM v WHERE hour IS NOT NULL AND isfinite(value)),
a AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY "column", hour) AS mad FROM m)
SELECT *, CASE WHEN mad > 0 THEN 0.6745 * (value - median) / mad END AS score FROM a WHERE 0.6745 * abs(value - median) > 3.5 * mad"""


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings, each missing measure filled with its hour's mean of that measure."""
    return H.fill_from_hour(_clean_rows(spark, tables_dir))


FILL_MISSING_SQL = f"""WITH {READINGS_CTE}, {CLEAN_CTE},
h AS (SELECT date_trunc('hour', column4) AS hour, avg(column1) AS m1, avg(column2) AS m2 FROM c GROUP BY 1)
SELECT coalesce(c.column1, h.m1) AS column1, coalesce(c.column2, h.m2) AS column2, c.column3, c.column4
FROM c LEFT JOIN h ON h.hour = date_trunc('hour', c.column4)"""


def hourly_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the live feed: rows on time and late, and both means at closing and in the end."""
    return L.hourly_restatement(read_table(spark, tables_dir, "readings_feed"))


HOURLY_RESTATEMENT_SQL = f"""WITH r AS (
  SELECT CASE WHEN isnan(column1) THEN NULL ELSE column1 END AS column1,
         CASE WHEN isnan(column2) THEN NULL ELSE column2 END AS column2, column3, column4, arrived_at
  FROM readings_feed),
f AS (SELECT column1, column2, CASE WHEN {HAS_DIGIT} THEN column3 ELSE '' END AS column3, column4, min(arrived_at) AS arrived_at
      FROM r WHERE NOT ({IS_BLANK}) AND hour(column4) NOT IN (1, 2) GROUP BY 1, 2, 3, 4),
t AS (SELECT *, date_trunc('hour', column4) AS hour, arrived_at < date_trunc('hour', column4) + INTERVAL 3 HOUR AS on_time FROM f)
SELECT hour, count(*) FILTER (WHERE on_time)::BIGINT AS rows_on_time, count(*) FILTER (WHERE NOT on_time)::BIGINT AS rows_late,
       avg(column1) FILTER (WHERE on_time) AS mean_column1_closed, avg(column1) AS mean_column1_final,
       avg(column2) FILTER (WHERE on_time) AS mean_column2_closed, avg(column2) AS mean_column2_final
FROM t GROUP BY hour"""


def union_matched_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fallback join as matched rows UNION ALL retried rows (same rows as the fallback join)."""
    return H.union_matched_fallback(*_rows_and_stats(spark, tables_dir))


def enrich_nearest_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship job: clean, hourly statistics, nearest hour with own-hour fallback."""
    from horae.plans.pipeline import enrich_nearest_hour as enrich

    return enrich(read_readings(spark, tables_dir))


ENRICH_NEAREST_HOUR_SQL = JOIN_NEAREST_FALLBACK_SQL


# ------------------------------------------------------ database-style jobs

def sql_enrich_own_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database-style cleaned rows with their own hour's statistics."""
    from horae.plans.pipeline import sql_enrich

    return sql_enrich(read_readings(spark, tables_dir), "own")


_SQL_STATS_COLS = "a.hour_column4, a.unique_column3_count, a.mean_column1, a.mean_column2, a.median_column1, a.median_column2"
_T = "t.column1, t.column2, t.column3, t.column4"

SQL_ENRICH_OWN_HOUR_SQL = f"""WITH {READINGS_CTE}, {CLEAN_SQL_DEDUP_FIRST_CTE}, {SQL_STATS_CTE}
SELECT {_T}, {_SQL_STATS_COLS}
FROM t LEFT JOIN a ON date_trunc('hour', t.column4) = a.hour_column4"""


def sql_enrich_nearest_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database-style cleaned rows with their nearest hour's statistics, NULL when absent."""
    from horae.plans.pipeline import sql_enrich

    return sql_enrich(read_readings(spark, tables_dir), "nearest")


SQL_ENRICH_NEAREST_HOUR_SQL = f"""WITH {READINGS_CTE}, {CLEAN_SQL_DEDUP_FIRST_CTE}, {SQL_STATS_CTE}
SELECT minute(t.column4)::BIGINT AS minutes, {_T}, {_SQL_STATS_COLS}
FROM t LEFT JOIN a ON date_trunc('hour', t.column4 + INTERVAL 30 MINUTE) = a.hour_column4"""


def sql_enrich_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database-style cleaned rows with nearest-hour statistics, else own-hour ones."""
    from horae.plans.pipeline import sql_enrich

    return sql_enrich(read_readings(spark, tables_dir), "fallback")



# ------------------------------------------------------------ column helpers

def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time as colon-fraction text with milliseconds."""
    df = read_raw_readings(spark, tables_dir)
    return df.select("column4", X.format_colon_timestamp("column4").alias("time_text"))


FORMAT_TIMESTAMP_SQL = "SELECT column4, strftime(column4, '%Y-%m-%d %H:%M:%S:%g') AS time_text FROM readings"


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of day and minute of hour of each reading's time."""
    df = read_raw_readings(spark, tables_dir)
    return df.select("column4", X.hour_of_day("column4").alias("hour"), X.minute_of_hour("column4").alias("minute"))


TIME_PARTS_SQL = "SELECT column4, hour(column4)::INTEGER AS hour, minute(column4)::INTEGER AS minute FROM readings"


def floor_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time truncated to its hour."""
    df = read_raw_readings(spark, tables_dir)
    return df.select("column4", X.floor_hour("column4").alias("hour"))


FLOOR_HOUR_SQL = "SELECT column4, date_trunc('hour', column4) AS hour FROM readings"


def next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time plus one hour."""
    df = read_raw_readings(spark, tables_dir)
    return df.select("column4", X.next_hour("column4").alias("plus_hour"))


NEXT_HOUR_SQL = "SELECT column4, column4 + INTERVAL 1 HOUR AS plus_hour FROM readings"


def round_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time rounded to the nearest hour, half past going up."""
    df = read_raw_readings(spark, tables_dir)
    return df.select("column4", X.round_hour("column4").alias("nearest_hour"))


ROUND_HOUR_SQL = "SELECT column4, date_trunc('hour', column4 + INTERVAL 30 MINUTE) AS nearest_hour FROM readings"


def contains_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each label holds a Unicode digit and whether it holds 0-9."""
    df = read_raw_readings(spark, tables_dir)
    return df.select(
        "column3",
        X.has_digit("column3").alias("has_digit"),
        X.has_ascii_digit("column3").alias("has_ascii_digit"),
    )


CONTAINS_DIGIT_SQL = f"""SELECT column3,
       regexp_matches(column3, '{HAS_DIGIT.split("'")[1]}') AS has_digit,
       regexp_matches(column3, '[0-9]') AS has_ascii_digit
FROM readings"""


def clamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """column1 limited to [25, 135]."""
    df = read_raw_readings(spark, tables_dir)
    return df.select("column1", X.clamp("column1", 25.0, 135.0).alias("clamped"))


CLAMP_SQL = """SELECT column1,
       CASE WHEN isnan(column1) THEN NULL WHEN column1 < 25 THEN 25.0
            WHEN column1 > 135 THEN 135.0 ELSE column1 END AS clamped
FROM readings"""
