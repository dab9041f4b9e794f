import datetime as dt

import pytest
from pyspark.sql import functions as F

from horae.functions import chars
from horae.functions import columns as X


def test_white_space_list_is_python_isspace():
    assert set(chars.WHITE_SPACE_CODE_POINTS) == {c for c in range(0x110000) if chr(c).isspace()}


def test_digit_class_covers_numeric_digits(spark):
    samples = ["abc", "a1", "x²", "٣ab", "७", "７", "\U0001d7ce", "½", "", None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(X.has_digit("s")).collect()]
    assert got == [False, True, True, True, True, True, True, False, False, None]


def test_blank_labels(spark):
    samples = ["", " ", "\t", " ", "　", "\x1c", " a ", "NA", None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(X.is_blank("s")).collect()]
    assert got == [True, True, True, True, True, True, False, False, True]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-01 00:00:00:086", dt.datetime(2025, 1, 1, 0, 0, 0, 86000)),
        ("2025-01-01 00:00:00:5", dt.datetime(2025, 1, 1, 0, 0, 0, 500000)),
        ("2025-01-01 00:00:00:123456", dt.datetime(2025, 1, 1, 0, 0, 0, 123456)),
        ("2025-01-01 00:00:00:123456789", dt.datetime(2025, 1, 1, 0, 0, 0, 123456)),
        ("2025-1-2 3:57:53:465", dt.datetime(2025, 1, 2, 3, 57, 53, 465000)),
        ("2025-01-01 00:00:00.086", None),
        ("2025-01-01 00:00:00", None),
        ("2025-01-01T00:00:00:086", None),
        ("2025-13-01 00:00:00:086", None),
        ("2025-02-30 00:00:00:086", None),
        ("2025-01-01 00:00:60:000", None),
        ("not a time", None),
        (None, None),
    ],
)
def test_parse_colon_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(X.parse_colon_timestamp("s")).first()[0] == expected


def test_parse_colon_timestamp_takes_no_text_apart_repeatedly(spark):
    """Each use of a split would split the text again, as generators don't share common parts."""
    texts = ["0000-1-1 0:0:0:0", "2025-01-05 12:30:45:123\n", "2025-01-05 12:30:45:999999999", "2025-01-05 24:00:00:0", "2025-01-05 12:60:00:0", "2025-01-05 12:30:45:12Z", " 2025-01-05 12:30:45:12", "2025-01-05 12:30:45.12", "", None]
    times = spark.createDataFrame([(text,) for text in texts], "s string").select(X.parse_colon_timestamp("s").alias("t"))
    assert times._jdf.queryExecution().optimizedPlan().toString().count("split(") <= 1
    assert [r[0] for r in times.select(F.col("t").cast("string")).collect()] == ["0000-01-01 00:00:00", "2025-01-05 12:30:45.123", "2025-01-05 12:30:45.999999"] + [None] * 7


def test_time_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT * FROM VALUES (timestamp_ntz'2025-03-09 02:30:00'), (timestamp_ntz'2024-03-10 02:30:00'),"
            " (timestamp_ntz'2025-01-01 10:29:59.999'), (timestamp_ntz'2025-01-01 10:30:00'),"
            " (timestamp_ntz'2025-12-31 23:30:00') AS t(ts)"
        )
        rows = df.select(X.floor_hour("ts"), X.round_hour("ts"), X.next_hour("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r[0] for r in rows] == [
        dt.datetime(2025, 3, 9, 2), dt.datetime(2024, 3, 10, 2), dt.datetime(2025, 1, 1, 10),
        dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 12, 31, 23),
    ]
    assert [r[1] for r in rows] == [
        dt.datetime(2025, 3, 9, 3), dt.datetime(2024, 3, 10, 3), dt.datetime(2025, 1, 1, 10),
        dt.datetime(2025, 1, 1, 11), dt.datetime(2026, 1, 1, 0),
    ]
    assert rows[0][2] == dt.datetime(2025, 3, 9, 3, 30)


def test_format_timestamp_truncates(spark):
    df = spark.sql("SELECT timestamp_ntz'2025-01-01 00:00:00.086999' AS t")
    assert df.select(X.format_colon_timestamp("t")).first()[0] == "2025-01-01 00:00:00:086"


def test_clamp(spark):
    df = spark.createDataFrame([(10.0,), (200.0,), (50.0,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(X.clamp("x", 25.0, 135.0)).collect()] == [25.0, 135.0, 50.0, None, None]


def test_parse_number(spark):
    vals = ["1", "2.50", "1.123097e+02", "-3", "abc", "1e", "", None, "inf"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(X.parse_number("s")).collect()] == [1.0, 2.5, 112.3097, -3.0, None, None, None, None, None]


def test_fill_missing(spark):
    df = spark.createDataFrame([(None, 2.0, 3.0), (float("nan"), None, 4.0), (1.0, 2.0, 3.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(X.fill_missing("a", "b", "c")).collect()] == [2.0, 4.0, 1.0]
