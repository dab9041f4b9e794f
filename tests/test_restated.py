"""Late rows, filled measures, gaps, outliers, daily drift and CSV loads with a quarantine."""

import datetime as dt
import math
import os

import pytest
from compare import assert_same_rows, duck
from pyspark.sql import functions as F

from horae.operators.cleaning import nan_as_null
from horae.operators.drift import daily_drift
from horae.operators.gaps import measure_gaps
from horae.operators.hourly import fill_from_hour
from horae.operators.lateness import hourly_restatement
from horae.operators.outliers import hourly_outliers
from horae.plans import profile_queries, readings_queries
from horae.sinks.csv_load import load_csv_lines, read_loaded

READING = "column1 double, column2 double, column3 string, column4 timestamp_ntz"
NOON = dt.datetime(2025, 1, 5, 12)
minutes = lambda count: dt.timedelta(minutes=count)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (readings_queries.fill_missing, readings_queries.FILL_MISSING_SQL),
        (readings_queries.hourly_restatement, readings_queries.HOURLY_RESTATEMENT_SQL),
        (readings_queries.hourly_outliers, readings_queries.HOURLY_OUTLIERS_SQL),
        (profile_queries.daily_drift, profile_queries.DAILY_DRIFT_SQL),
        (profile_queries.measure_gaps, profile_queries.MEASURE_GAPS_SQL),
    ],
)
def test_against_sql(spark, data_dir, folder, query, sql):
    assert_same_rows(query(spark, f"{data_dir}/{folder}"), duck(f"{data_dir}/{folder}", sql))


def test_rows_at_closing_and_repeated_deliveries(spark):
    """The hour of 12:00 closes at 15:00 with an allowance of two hours."""
    rows = [
        (1.0, None, "a1", NOON, NOON + minutes(179)),
        (2.0, 5.0, "a2", NOON + minutes(59), NOON + minutes(180)),  # arrives exactly at closing
        (4.0, 7.0, "a3", NOON, NOON + minutes(500)),
        (4.0, 7.0, "a3", NOON, NOON + minutes(1)),  # an earlier delivery of the same reading
        (9.0, 9.0, "a4", None, NOON),
        (8.0, None, "a5", NOON + minutes(60), NOON + minutes(900)),
    ]
    found = hourly_restatement(spark.createDataFrame(rows, READING + ", arrived_at timestamp_ntz")).orderBy("hour").collect()
    assert [tuple(r) for r in found] == [(NOON, 2, 1, 2.5, 7 / 3, 7.0, 6.0), (NOON + minutes(60), 0, 1, None, 8.0, None, None)]


def test_filling_changes_no_mean(spark):
    rows = [(1.0, None, "a1", NOON), (3.0, math.nan, "a2", NOON), (None, 4.0, "a3", NOON), (None, None, "a4", None), (None, None, "a5", NOON + minutes(60))]
    rows = nan_as_null(spark.createDataFrame(rows, READING))
    filled = fill_from_hour(rows)
    assert sorted(tuple(r)[:3] for r in filled.collect() if r.column1) == [(1.0, 4.0, "a1"), (2.0, 4.0, "a3"), (3.0, 4.0, "a2")]
    assert filled.where("column1 is null and column2 is null").count() == 2
    means = lambda table: table.groupBy(F.date_trunc("hour", "column4")).agg(F.avg("column1"), F.avg("column2")).collect()
    assert set(means(filled)) == set(means(rows))


def test_gaps_across_slots_and_rows_within(spark):
    at = lambda x: NOON + dt.timedelta(minutes=x)
    rows = [(1.0, None, "a", at(x)) for x in (0, 0, 9.99, 20, 55, 65)]  # 10.01, 35 and 10 minutes apart
    rows += [(None, None, "b", at(x)) for x in (20, 21, 21, 33, 47, 54, 55, 70)] + [(math.nan, 1.0, "c", at(12)), (5.0, None, "d", None)]
    found = measure_gaps(spark.createDataFrame(rows, READING)).orderBy("gap_start").collect()
    assert [tuple(r) for r in found] == [
        ("column1", at(9.99), at(20), 600.6, 1),
        ("column1", at(20), at(55), 2100.0, 5),
        ("column1", at(55), at(65), 600.0, 0),
    ]


def test_outliers_of_constant_and_spread_hours(spark):
    rows = [(5.0, float(x), f"r{x}", NOON) for x in range(9)] + [(5.5, 100.0, "far", NOON), (math.inf, None, "inf", NOON), (9.0, 9.0, "no time", None)]
    found = {(r.column, r.column3): (r.value, r.median, r.mad, r.score) for r in hourly_outliers(nan_as_null(spark.createDataFrame(rows, READING))).collect()}
    assert found == {("column1", "far"): (5.5, 5.0, 0.0, None), ("column2", "far"): (100.0, 4.5, 2.5, pytest.approx(0.6745 * 95.5 / 2.5))}


@pytest.mark.parametrize("partitions", [1, 7])
def test_drift_as_by_definition(spark, partitions):
    """Days of very different size, frequent values and values in several days."""
    day = lambda k: NOON + dt.timedelta(days=k)
    values = [(k, float((i * i) % (5 + 4 * k))) for k in range(4) for i in range([400, 30, 3, 1][k])] + [(None, 2.0)] * 20
    rows = [(x, None if i % 3 else math.nan, "x", None if k is None else day(k)) for i, (k, x) in enumerate(values)]
    share = lambda own, v: sum(x <= v for x in own) / len(own)
    whole = [x for _, x in values]
    expected = {}
    for k in range(4):
        own = [x for d, x in values if d == k]
        expected[day(k).date()] = (len(own), sum(own) / len(own), max(abs(share(own, v) - share(whole, v)) for v in set(whole)))
    found = daily_drift(spark.createDataFrame(rows, READING), partitions=partitions).collect()
    assert {r.column for r in found} == {"column1"} and len(found) == 4
    for r in found:
        assert (r.n, r.mean, r.drift) == pytest.approx(expected[r.day])


def test_each_record_is_in_one_table_of_the_newest_finished_load(spark, scratch):
    head, time = "column1,column2,column3,column4", "2025-01-05 12:00:00:000"
    bodies = {
        f"1,2,ok1,{time}": None, "NA,,,": None, head: "header", "1,2,x": "fields", f"1,2,x,{time},": "fields",
        f"one,two,x,{time}": "column1", f"1,two,x,{time}": "column2", "1,2,x,soon": "column4", f'1,2,"a,b",{time}': None,
    }
    lines = [("f", i + 1, line) for i, line in enumerate([head, *bodies, ""])]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    for _ in range(2):
        loaded = load_csv_lines(frame, f"{scratch}/load")
        assert {r.line: r.reason for r in loaded.quarantine.collect()} == {line: why for line, why in bodies.items() if why}
        assert {r.line_no for r in loaded.records.collect()} == {i + 2 for i, why in enumerate(bodies.values()) if not why}
    # What a load that was stopped leaves behind isn't read, and the next one succeeds.
    loaded.records.withColumn("state", F.lit("loaded")).write.partitionBy("state").parquet(f"{scratch}/load/version=3")
    os.remove(f"{scratch}/load/version=3/_SUCCESS")
    assert read_loaded(spark, f"{scratch}/load").records.count() == 3
    assert load_csv_lines(frame.limit(3), f"{scratch}/load").records.count() == 2
