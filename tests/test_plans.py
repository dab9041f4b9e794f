"""Plan shapes that matter at scale: no nested loops, no Python on hot paths, pruned scans."""

from horae.operators import cleaning as C
from horae.operators import hourly as H
from horae.plans import readings_queries as Q
from horae.plans.tables import read_readings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_join_is_broadcast_without_python(spark, small_dir):
    rows = Q._clean_rows(spark, small_dir)
    stats, n = H.materialized_stats(H.hourly_stats(rows, row_bound=rows.count()))
    plan = _plan(H.join_nearest_fallback(rows, stats, n))
    assert "BroadcastHashJoin" in plan
    for bad in ("NestedLoopJoin", "Cartesian", "EvalPython", "ArrowEvalPython", "Exchange hashpartitioning"):
        assert bad not in plan


def test_cleaning_is_one_shuffle_and_pushes_no_python(spark, small_dir):
    plan = _plan(C.clean(read_readings(spark, small_dir)))
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan


def test_hourly_statistics_read_only_needed_columns(spark, small_dir):
    rows = Q._clean_rows(spark, small_dir)
    plan = _plan(H.hourly_stats(rows, row_bound=rows.count()))
    assert "ReadSchema: struct<column3:string,column4:timestamp_ntz>" in plan
    assert "ReadSchema: struct<column1:double,column2:double,column4:timestamp_ntz>" in plan
    assert "NestedLoopJoin" not in plan


def test_hour_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    df = read_readings(spark, small_dir).where(F.col("column4") >= F.lit("2025-01-02").cast("timestamp_ntz"))
    assert "PushedFilters: [IsNotNull(column4), GreaterThanOrEqual(column4," in _plan(df)
