"""SQL fragments for the reference statements of readings queries.

The statements run on DuckDB over views named after the tables; tests
compare each Spark query with its statement. Character classes come from
``horae.functions.chars`` so both engines test exactly the same characters.
"""

from __future__ import annotations

from horae.functions.chars import digit_class, non_space_class

# The readings table with NaN measures as NULL.
READINGS_CTE = """r AS (
  SELECT CASE WHEN isnan(column1) THEN NULL ELSE column1 END AS column1,
         CASE WHEN isnan(column2) THEN NULL ELSE column2 END AS column2,
         column3, column4
  FROM readings)"""

IS_BLANK = f"NOT regexp_matches(coalesce(column3, ''), '{non_space_class()}')"
HAS_DIGIT = f"coalesce(regexp_matches(column3, '{digit_class()}'), false)"
HAS_ASCII_DIGIT = "coalesce(regexp_matches(column3, '[0-9]'), false)"
NOT_EXCLUDED_HOUR = "(column4 IS NULL OR hour(column4) NOT IN (1, 2))"

# Rows of the default cleaning, with multiplicity.
CLEAN_KEEP_CTE = f"""ck AS (
  SELECT column1, column2,
         CASE WHEN {HAS_DIGIT} THEN column3 ELSE '' END AS column3,
         column4
  FROM r
  WHERE NOT ({IS_BLANK}) AND {NOT_EXCLUDED_HOUR})"""

# Rows of the default cleaning, repeats removed.
CLEAN_CTE = CLEAN_KEEP_CTE + """,
c AS (SELECT DISTINCT * FROM ck)"""

# Database-style cleaning with the dedup first.
CLEAN_SQL_DEDUP_FIRST_CTE = f"""d AS (SELECT DISTINCT * FROM r),
t AS (
  SELECT column1, column2,
         CASE WHEN {HAS_ASCII_DIGIT} THEN column3 ELSE '' END AS column3,
         column4
  FROM d
  WHERE column3 IS NOT NULL AND column3 <> ''
    AND column4 IS NOT NULL AND hour(column4) NOT IN (1, 2))"""

STAT_NAMES = ("unique_values_count", "mean_column1", "median_column1", "mean_column2", "median_column2")

# Hourly statistics of the cleaned rows ``c``.
STATS_CTE = """s AS (
  SELECT date_trunc('hour', column4) AS hour,
         count(DISTINCT column3) AS unique_values_count,
         avg(column1) AS mean_column1,
         median(column1) AS median_column1,
         avg(column2) AS mean_column2,
         median(column2) AS median_column2
  FROM c WHERE column4 IS NOT NULL GROUP BY 1)"""

# Hourly statistics of the database-style rows ``t``, database names.
SQL_STATS_CTE = """a AS (
  SELECT date_trunc('hour', column4) AS hour_column4,
         count(DISTINCT column3) AS unique_column3_count,
         avg(column1) AS mean_column1,
         avg(column2) AS mean_column2,
         median(column1) AS median_column1,
         median(column2) AS median_column2
  FROM t GROUP BY 1)"""

BASE_HOUR = "date_trunc('hour', c.column4)"
NEAREST_HOUR = "date_trunc('hour', c.column4 + INTERVAL 30 MINUTE)"


def pick_stats(condition: str, first: str, second: str) -> str:
    """Statistics columns taken from ``first`` when ``condition`` holds, else ``second``."""
    cols = ("hour",) + STAT_NAMES
    return ",\n       ".join(
        f"CASE WHEN {condition} THEN {first}.{c} ELSE {second}.{c} END AS {c}" for c in cols
    )
