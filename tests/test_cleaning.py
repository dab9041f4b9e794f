import datetime as dt

import pytest

from compare import assert_same_rows, duck
from horae.operators import cleaning as C
from horae.plans import readings_queries as Q

SCHEMA = "column1 double, column2 double, column3 string, column4 timestamp_ntz"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def at(h, m=0):
    return dt.datetime(2023, 10, 1, h, m)


def test_duplicates_removed(spark):
    df = rows(spark, [(1.0, 10.0, "abc123", at(11, 30)), (2.0, 20.0, "def", at(12)),
                      (3.0, 30.0, "ghi456", at(4)), (3.0, 30.0, "ghi456", at(4))])
    assert C.clean(df).count() == 3


def test_excluded_hour(spark):
    df = rows(spark, [(1.0, 10.0, "abc123", at(1, 30)), (3.0, 30.0, "ghi456", at(4))])
    assert C.clean(df).count() == 1


def test_digit_free_label_blanked(spark):
    df = rows(spark, [(1.0, 10.0, "abc123", at(11, 30)), (2.0, 20.0, "def", at(12)), (3.0, 30.0, "ghi456", at(4))])
    assert sorted(r.column3 for r in C.clean(df).collect()) == ["", "abc123", "ghi456"]


def test_empty_label_dropped(spark):
    df = rows(spark, [(1.0, 10.0, "abc123", at(11, 30)), (2.0, 20.0, "", at(12)), (3.0, 30.0, "ghi456", at(4))])
    assert C.clean(df).count() == 2


def test_edge_cases_of_the_three_presets(spark):
    # Made-up rows covering the cases where the presets disagree.
    df = rows(spark, [
        (1.0, 1.0, "\t", at(5)),
        (2.0, 2.0, "x²", at(5)),
        (3.0, 3.0, "abc", at(6)),
        (3.0, 3.0, "def", at(6)),
        (4.0, 4.0, "a4", None),
        (5.0, 5.0, "b5", dt.datetime(2023, 10, 1, 0, 59, 59, 999000)),
        (6.0, 6.0, "c6", dt.datetime(2023, 10, 1, 2, 59, 59, 999000)),
        (7.0, 7.0, "d7", at(3)),
        (float("nan"), 8.0, "e8", at(7)),
    ])
    default = {tuple(r) for r in C.clean(df).collect()}
    assert (2.0, 2.0, "x²", at(5)) in default
    assert (4.0, 4.0, "a4", None) in default
    assert not any(r[0] == 1.0 for r in default)
    assert sum(1 for r in default if r[0] == 3.0) == 1
    assert not any(r[0] == 6.0 for r in default)
    assert (None, 8.0, "e8", at(7)) in default
    sql = C.clean_sql(df).collect()
    assert (1.0, 1.0, "", at(5)) in {tuple(r) for r in sql}
    assert (2.0, 2.0, "", at(5)) in {tuple(r) for r in sql}
    assert not any(r[0] == 4.0 for r in sql)
    first = C.clean_sql_dedup_first(df).collect()
    assert sum(1 for r in first if r[0] == 3.0) == 2


def test_cleaning_not_idempotent(spark):
    df = rows(spark, [(1.0, 1.0, "abc", at(5))])
    once = C.clean(df)
    assert once.count() == 1 and C.clean(once).count() == 0


QUERIES = [
    "drop_blank", "drop_empty", "exclude_hours", "exclude_hours_sql", "blank_without_digit", "clean",
    "clean_keep_duplicates", "clean_by_hour", "clean_sql", "clean_sql_dedup_first", "dedup_rows", "cleaning_audit",
]


@pytest.mark.parametrize("name", QUERIES)
def test_against_sql(spark, small_dir, name):
    assert_same_rows(getattr(Q, name)(spark, small_dir), duck(small_dir, getattr(Q, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", ["clean", "clean_sql", "cleaning_audit"])
def test_odd_tables_against_sql(spark, odd_dir, name):
    assert_same_rows(getattr(Q, name)(spark, odd_dir), duck(odd_dir, getattr(Q, name.upper() + "_SQL")))
