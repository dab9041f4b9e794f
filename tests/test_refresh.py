import datetime as dt
from collections import Counter

import pytest

from horae.operators.cleaning import nan_as_null
from horae.plans import refresh
from horae.session import ScratchSpace, setting

READING = "column1 double, column2 double, column3 string, column4 timestamp_ntz"


def as_rows(table):
    return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in table.collect())


def test_a_first_load_copies_its_readings_once(spark, scratch, monkeypatch):
    copied, materialize = {}, ScratchSpace.materialize

    def counted(self, table, name="table"):
        copy = materialize(self, table, name)
        copied[name] = copy.count()
        return copy

    monkeypatch.setattr(ScratchSpace, "materialize", counted)
    readings = spark.range(600).selectExpr("double(id) column1", "double(id) column2", "'a1' column3", "timestamp_ntz'2025-01-01 05:00:00' + make_interval(0, 0, 0, int(id % 3)) column4")
    assert [tuple(r)[1:] for r in refresh.add_readings(readings, scratch).collect()] == [(200, 200, 0)] * 3
    assert sum(copied.values()) == 600 + 3


def test_a_small_day_is_one_file(spark, scratch):
    readings = spark.range(600).selectExpr("double(id) column1", "double(id) column2", "'a1' column3", "make_timestamp_ntz(2025, 1, 1 + int(id % 3), 4 + int(id % 19), 0, 0) column4")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        refresh.add_readings(readings, scratch)
    assert refresh.read_enriched(spark, scratch).count() == 600
    assert len(refresh.read_enriched(spark, scratch).inputFiles()) == 3
