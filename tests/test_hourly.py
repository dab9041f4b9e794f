import datetime as dt
import re
import statistics

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from horae.operators import hourly as H
from horae.operators import quantiles
from horae.operators.quantiles import exact_medians
from horae.plans import readings_queries as Q

SCHEMA = "column1 double, column2 double, column3 string, column4 timestamp_ntz"

# Fourteen readings over four hours of 2024-03-02 (hour, minute, column1, column2, label).
F2 = [
    (10, 5, 1, 5, "A"), (10, 15, 2, 10, "B"), (10, 45, 100, 50, "A"), (10, 55, 4, 100, "C"),
    (11, 5, 10, 2, "D"), (11, 15, 20, 8, "E"), (11, 25, 30, 30, "D"), (11, 35, 40, 35, "F"), (11, 45, 90, 90, "G"),
    (12, 5, 5, 1, "H"), (12, 15, 15, 7, "I"), (12, 25, 40, 50, "J"),
    (13, 5, 8, 9, "K"), (13, 45, 25, 30, "L"),
]


@pytest.fixture(scope="module")
def f2(spark):
    data = [(float(a), float(b), c, dt.datetime(2024, 3, 2, h, m)) for h, m, a, b, c in F2]
    return spark.createDataFrame(data, SCHEMA)


def test_hourly_stats_golden(f2):
    got = {r.hour.hour: r for r in H.hourly_stats(f2).collect()}
    assert got[10].unique_values_count == 3 and got[10].mean_column1 == 26.75 and got[10].median_column1 == 3
    assert got[10].mean_column2 == 41.25 and got[10].median_column2 == 30
    assert got[11].unique_values_count == 4 and got[11].mean_column1 == 38 and got[11].median_column1 == 30
    assert got[11].mean_column2 == 33 and got[11].median_column2 == 30
    assert got[12].mean_column1 == 20 and got[12].median_column1 == 15 and abs(got[12].mean_column2 - 19.333333) < 1e-6
    assert got[13].median_column1 == 16.5 and got[13].median_column2 == 19.5


def test_joins_keep_rows_and_pick_hours(f2):
    stats, n = H.materialized_stats(H.hourly_stats(f2))
    for join in (H.join_floor_hour, H.join_nearest_hour, H.join_nearest_fallback, H.join_nearest_existing, H.join_nearest_fill):
        assert join(f2, stats, n).count() == 14
    near = {(r.column4.hour, r.column4.minute): r.hour for r in H.join_nearest_hour(f2, stats, n).collect()}
    assert near[(10, 45)].hour == 11 and near[(11, 35)].hour == 12 and near[(13, 45)] is None
    fb = {(r.column4.hour, r.column4.minute): r.hour for r in H.join_nearest_fallback(f2, stats, n).collect()}
    assert fb[(13, 45)].hour == 13 and fb[(10, 5)].hour == 10


def test_fallback_variants_differ_on_all_null_hour(spark):
    # Made-up rows: hour 11 exists but all its column1 values are NULL.
    data = [(1.0, 1.0, "a1", dt.datetime(2024, 1, 1, 10, 45)), (None, 2.0, "b2", dt.datetime(2024, 1, 1, 11, 10))]
    df = spark.createDataFrame(data, SCHEMA)
    stats, n = H.materialized_stats(H.hourly_stats(df))

    def row(join):
        return [r for r in join(df, stats, n).collect() if r.column4.hour == 10][0]

    assert row(H.join_nearest_fallback).hour.hour == 10
    assert row(H.join_nearest_existing).hour.hour == 11
    fill = row(H.join_nearest_fill)
    assert fill.hour.hour == 11 and fill.mean_column1 == 1.0 and fill.mean_column2 == 2.0


def test_union_form_equals_fallback(f2):
    stats, n = H.materialized_stats(H.hourly_stats(f2))
    a = sorted(map(tuple, H.join_nearest_fallback(f2, stats, n).collect()), key=str)
    b = sorted(map(tuple, H.union_matched_fallback(f2, stats, n).collect()), key=str)
    assert a == b


def test_exact_median_refinement_on_a_hot_group(spark):
    """Force the bucket search with a tiny slice size and compare with DuckDB's median."""
    df = spark.range(0, 20000).select(
        (F.col("id") % 3).alias("g"),
        F.when(F.col("id") % 3 == 0, F.col("id") * 0.5).otherwise(F.pow(F.col("id") % 97, 3) / 7.0).alias("v"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 11 * 1.0).alias("w"),
    ).union(spark.createDataFrame([(None, 1.0, 2.0), (None, 3.0, None)], "g long, v double, w double"))
    got = exact_medians(df, ["g"], ["v", "w"], max_slice=50, buckets=16).toPandas()
    pdf = df.toPandas()
    con = duckdb.connect()
    want = con.execute("SELECT g, median(v) AS median_v, median(w) AS median_w FROM pdf GROUP BY g").df()
    got = got.sort_values("g", na_position="last").reset_index(drop=True)
    want = want.sort_values("g", na_position="last").reset_index(drop=True)
    assert list(got["g"].fillna(-1)) == list(want["g"].fillna(-1))
    for c in ("median_v", "median_w"):
        for a, b in zip(got[c], want[c]):
            assert (a != a and b != b) or abs(a - b) < 1e-9


def test_refined_hourly_table_matches_direct(spark, small_dir):
    rows = H.with_hour(Q._clean_rows(spark, small_dir)).where(F.col("hour").isNotNull())
    direct = H.hourly_table(rows).orderBy("hour").collect()
    refined = H.hourly_table(rows, row_bound=10**9, max_slice=5).orderBy("hour").collect()
    assert len(direct) == len(refined)
    for a, b in zip(direct, refined):
        for x, y in zip(a, b):
            assert (x is None and y is None) or (x == y) or abs(x - y) < 1e-9


QUERIES = [
    "hourly_distinct", "hourly_mean", "hourly_median", "hourly_stats", "hourly_stats_sql",
    "join_floor_hour", "join_nearest_hour", "join_nearest_fallback", "join_nearest_existing", "join_nearest_fill",
    "enrich_nearest_hour", "sql_enrich_own_hour", "sql_enrich_nearest_hour",
    "format_timestamp", "time_parts", "floor_hour", "next_hour", "round_hour", "contains_digit", "clamp",
]


@pytest.mark.parametrize("name", QUERIES)
def test_against_sql(spark, small_dir, name):
    assert_same_rows(getattr(Q, name)(spark, small_dir), duck(small_dir, getattr(Q, name.upper() + "_SQL")))


def test_database_style_fallback_against_plain_loops(spark, small_dir):
    rows = {tuple(None if x != x else x for x in r) for r in spark.read.parquet(f"{small_dir}/readings.parquet").collect()}
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    kept, hours = [], {}
    for a, b, label, time in rows:
        if label and time is not None and time.hour not in (1, 2):
            row = (a, b, label if re.search("[0-9]", label) else "", time)
            kept.append(row)
            hours.setdefault(hour(time), []).append(row)
    stats = {}
    for key, members in hours.items():
        values = [[r[i] for r in members if r[i] is not None] for i in (0, 1)]
        stats[key] = (
            key, len({r[2] for r in members}),
            *[f(x) if x else None for f in (statistics.fmean, statistics.median) for x in values],
        )
    want = []
    for row in kept:
        near = hour(row[3] + dt.timedelta(minutes=30))
        chosen = near if near in stats else hour(row[3])
        want.append((chosen, *row, *stats[chosen]))
    got = Q.sql_enrich_fallback(spark, small_dir)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_hourly_stats_sql_order(spark, small_dir):
    got = Q.hourly_stats_sql(spark, small_dir)
    assert_same_rows(got, duck(small_dir, Q.HOURLY_STATS_SQL_SQL), ordered=True)


def test_flagship_on_odd_tables(spark, odd_dir):
    assert_same_rows(Q.enrich_nearest_hour(spark, odd_dir), duck(odd_dir, Q.ENRICH_NEAREST_HOUR_SQL))


def test_approximate_stats_within_bounds(spark, small_dir):
    approx = {r.hour: r for r in Q.hourly_stats_approx(spark, small_dir).collect()}
    exact = {r.hour: r for r in Q.hourly_stats(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for h, e in exact.items():
        a = approx[h]
        assert abs(a.unique_values_count - e.unique_values_count) <= max(1, 0.05 * e.unique_values_count)
        for c in ("mean_column1", "mean_column2"):
            assert (a[c] is None and e[c] is None) or abs(a[c] - e[c]) < 1e-9


def test_exact_medians_sort_only_values_near_the_medians(spark, monkeypatch):
    """One full group makes all groups take the rank search; the others' values aren't all sorted either."""
    df = spark.range(6500).selectExpr("if(id < 2000, 0, 1 + id % 5) g", "double(id) v")
    sorted_counts, select = [], quantiles._select_ranks

    def watched(long, targets, *rest):
        sorted_counts.extend(r.cnt for r in targets.select("cnt").collect())
        return select(long, targets, *rest)

    monkeypatch.setattr(quantiles, "_select_ranks", watched)
    got = {r.g: r.median_v for r in exact_medians(df, ["g"], ["v"], max_slice=1000).collect()}
    assert got == {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert max(sorted_counts) < 50
