"""Profiles of the readings measures: range, histograms, moments, intervals.

Functions take ``(spark, tables_dir)``; ``*_SQL`` constants state the
deterministic results as DuckDB statements over the ``readings`` view.
Bootstrap results are random by nature and are tested by their laws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horae.operators import fitting as D
from horae.operators import intervals as I
from horae.operators import profiling as P
from horae.operators import gaps
from horae.operators.drift import daily_drift as daily_distance
from horae.plans.tables import read_raw_readings

# Both measures of readings as (column, x), NaN read as NULL, NULLs dropped.
MEASURE_VALUES_CTE = """v AS (
  SELECT 'column1' AS "column", CASE WHEN isnan(column1) THEN NULL ELSE column1 END AS x FROM readings
  UNION ALL
  SELECT 'column2', CASE WHEN isnan(column2) THEN NULL ELSE column2 END FROM readings),
w AS (SELECT * FROM v WHERE x IS NOT NULL)"""


def histogram_sql(bins: int, columns_filter: str = "", values_cte: str = MEASURE_VALUES_CTE) -> str:
    """Brute-force histogram: every value tested against every bin's edges.

    ``values_cte`` must define ``w("column", x)`` with the non-NULL values.
    """
    return f"""WITH {values_cte},
f AS (
  SELECT "column", count(*) AS n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM w {columns_filter} GROUP BY 1),
b AS (
  SELECT f.*, i AS bin,
         lo + i * ((hi - lo) / {float(bins)}) AS e0,
         CASE WHEN i + 1 >= {bins} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {float(bins)}) END AS e1
  FROM f, range({bins}) t(i))
SELECT b."column", b.bin::BIGINT AS bin, b.e0 AS bin_lo, b.e1 AS bin_hi, count(w.x)::BIGINT AS count, any_value(b.n) AS n
FROM b LEFT JOIN w ON w."column" = b."column" AND w.x >= b.e0
                   AND (w.x < b.e1 OR (b.bin = {bins - 1} AND w.x <= b.e1))
GROUP BY b."column", b.bin, b.e0, b.e1"""


def column_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of each measure."""
    return P.column_range(read_raw_readings(spark, tables_dir))


COLUMN_RANGE_SQL = f"""WITH {MEASURE_VALUES_CTE}
SELECT "column", min(x) AS min_value, max(x) AS max_value FROM v GROUP BY 1"""


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of each measure over its range, empty bins kept."""
    return P.histogram(read_raw_readings(spark, tables_dir)).drop("n")


HISTOGRAM_SQL = f"""SELECT "column", bin, bin_lo, bin_hi, count FROM ({histogram_sql(10)})"""


def histogram_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram bins of each measure with centres and percents."""
    return P.histogram_percent(read_raw_readings(spark, tables_dir))


HISTOGRAM_PERCENT_SQL = f"""SELECT "column", bin, bin_lo, bin_hi, (bin_lo + bin_hi) / 2 AS center, count,
       100.0 * count / n AS percent
FROM ({histogram_sql(10)})"""


def moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, skewness and excess kurtosis of each measure."""
    return P.moments(read_raw_readings(spark, tables_dir))


MOMENTS_SQL = f"""WITH {MEASURE_VALUES_CTE},
m AS (SELECT "column", count(x) AS n, avg(x) AS mean FROM v GROUP BY 1),
c AS (SELECT v."column", any_value(m.n) AS n, any_value(m.mean) AS mean,
             avg((x - m.mean) ^ 2) AS m2, avg((x - m.mean) ^ 3) AS m3, avg((x - m.mean) ^ 4) AS m4,
             sum((x - m.mean) ^ 2) AS ss
      FROM v JOIN m USING ("column") WHERE x IS NOT NULL GROUP BY 1)
SELECT "column", n::BIGINT AS n, mean,
       CASE WHEN n >= 2 THEN sqrt(ss / (n - 1)) END AS std,
       CASE WHEN n >= 2 AND m2 > 0 THEN m3 / m2 ^ 1.5 END AS skewness,
       CASE WHEN n >= 2 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c"""


def ci_t(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student t 95% interval for the mean of each measure."""
    return I.ci_t(read_raw_readings(spark, tables_dir), level=0.95)


def bootstrap_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000 Poisson-bootstrap replicate means of each measure."""
    return I.bootstrap_means(read_raw_readings(spark, tables_dir, spread_out=True), replicates=1000)


def ci_bootstrap_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile bootstrap 95% interval for each measure's mean."""
    return I.ci_bootstrap(read_raw_readings(spark, tables_dir, spread_out=True), "percentile", level=0.95, replicates=1000)


def ci_bootstrap_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic (reflected) bootstrap 95% interval for each measure's mean."""
    return I.ci_bootstrap(read_raw_readings(spark, tables_dir, spread_out=True), "basic", level=0.95, replicates=1000)


def ci_bootstrap_bc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-corrected bootstrap 95% interval for each measure's mean."""
    return I.ci_bootstrap(read_raw_readings(spark, tables_dir, spread_out=True), "bc", level=0.95, replicates=1000)


def ci_bootstrap_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap interval whose method follows each measure's shape (10,000 replicates)."""
    return I.ci_bootstrap_auto(read_raw_readings(spark, tables_dir, spread_out=True), level=0.95, replicates=10000)


def ci_by_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """t interval for near-normal measures, percentile bootstrap otherwise."""
    return I.ci_by_shape(read_raw_readings(spark, tables_dir, spread_out=True), level=0.95, replicates=1000)


def density_vs_laplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin density histogram of column2 beside a Laplace(80, 20) density."""
    return P.density_vs_laplace(read_raw_readings(spark, tables_dir), "column2", bins=50, loc=80.0, scale=20.0)


_COLUMN2_ONLY = "WHERE \"column\" = 'column2'"

DENSITY_VS_LAPLACE_SQL = f"""SELECT bin, bin_lo, bin_hi, (bin_lo + bin_hi) / 2 AS center, count,
       count / (n * (bin_hi - bin_lo)) AS density,
       exp(-abs((bin_lo + bin_hi) / 2 - 80.0) / 20.0) / 40.0 AS laplace_pdf
FROM ({histogram_sql(50, _COLUMN2_ONLY)})"""


def measure_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of ten minutes or more without a usable value of a measure."""
    return gaps.measure_gaps(read_raw_readings(spark, tables_dir))


MEASURE_GAPS_SQL = """WITH u AS (
  SELECT DISTINCT 'column1' AS "column", column4 AS t FROM readings WHERE column1 IS NOT NULL AND NOT isnan(column1) AND column4 IS NOT NULL
  UNION ALL SELECT DISTINCT 'column2', column4 FROM readings WHERE column2 IS NOT NULL AND NOT isnan(column2) AND column4 IS NOT NULL),
n AS (SELECT "column", t AS gap_start, lead(t) OVER (PARTITION BY "column" ORDER BY t) AS gap_end FROM u),
g AS (SELECT * FROM n WHERE gap_end - gap_start >= INTERVAL 10 MINUTE)
SELECT "column", gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds, count(column4) AS rows_without_value
FROM g LEFT JOIN readings ON column4 > gap_start AND column4 < gap_end GROUP BY ALL"""


def daily_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's distribution of each measure departs from that of the whole table."""
    return daily_distance(read_raw_readings(spark, tables_dir))


# Both running shares at every value of the column, for every day.
DAILY_DRIFT_SQL = """WITH v AS (
  SELECT 'column1' AS "column", column4::DATE AS day, column1 AS x FROM readings
  UNION ALL SELECT 'column2', column4::DATE, column2 FROM readings),
w AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
f AS (SELECT "column", x, sum(count(*)) OVER (PARTITION BY "column" ORDER BY x) / sum(count(*)) OVER (PARTITION BY "column") AS share
      FROM w GROUP BY "column", x),
d AS (SELECT "column", day, count(*) AS n, avg(x) AS mean FROM w WHERE day IS NOT NULL GROUP BY "column", day),
e AS (SELECT "column", day, x, count(*) AS m FROM w GROUP BY "column", day, x),
g AS (SELECT d.*, f.share, sum(coalesce(e.m, 0)) OVER (PARTITION BY d."column", d.day ORDER BY f.x) / d.n AS own
      FROM d JOIN f ON f."column" = d."column" LEFT JOIN e ON e."column" = d."column" AND e.day = d.day AND e.x = f.x)
SELECT "column", day, n, mean, max(abs(own - share)) AS drift FROM g GROUP BY "column", day, n, mean"""


def histogram_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each measure on a 200-point grid."""
    return P.histogram_kde(read_raw_readings(spark, tables_dir), points=200, bins=50)


def measure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments, 10-bin histogram and shape-chosen 95% interval per measure, one row each."""
    df = read_raw_readings(spark, tables_dir, spread_out=True)
    m = P.moments(df)
    h = P.histogram(df, bins=10)
    arrays = h.groupBy("column").agg(
        F.sort_array(F.collect_list(F.struct("bin", "bin_lo", "bin_hi", "count"))).alias("_bins")
    ).select(
        "column",
        F.concat(
            F.transform("_bins", lambda b: b["bin_lo"]),
            F.array(F.element_at(F.col("_bins"), -1)["bin_hi"]),
        ).alias("bin_edges"),
        F.transform("_bins", lambda b: b["count"]).alias("bin_counts"),
    )
    ci = I.ci_by_shape(df, level=0.95, replicates=1000)
    return m.join(arrays, "column", "left").join(ci, "column", "left").select(
        "column", "n", "mean", "std", "skewness", "kurtosis", "bin_edges", "bin_counts", "method", "lower", "upper"
    )


def fit_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood fits of six families to each measure."""
    return D.fit_distributions(read_raw_readings(spark, tables_dir))


def ks_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS test of each measure against its fitted normal and exponential laws."""
    return D.ks_test(read_raw_readings(spark, tables_dir))


def best_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure, the fitted family with the highest KS p-value."""
    return D.best_fit(read_raw_readings(spark, tables_dir))


def fitted_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Central 95% range of each measure under its best-fitting family."""
    return D.fitted_interval(read_raw_readings(spark, tables_dir), level=0.95)
