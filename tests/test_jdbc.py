"""JDBC readers build the right Spark JDBC calls; a stub stands in for the session."""

from horae.sources import jdbc


class _Row(dict):
    def __getitem__(self, k):
        return dict.__getitem__(self, k)


class _Frame:
    dtypes = [("column1", "double"), ("column2", "double"), ("column3", "string"), ("column4", "timestamp_ntz")]

    def __init__(self, log, args, kwargs):
        self.log, self.args, self.kwargs = log, args, kwargs

    def first(self):
        return _Row(lo="2025-01-01 00:00:00", hi="2025-01-05 00:00:00")

    def select(self, *cols):
        self.log.append(("select", cols))
        return self


class _Reader:
    def __init__(self, log):
        self.log = log

    def jdbc(self, url, table, **kwargs):
        self.log.append(("jdbc", url, table, kwargs))
        return _Frame(self.log, (url, table), kwargs)


class _Session:
    def __init__(self):
        self.log = []
        self.read = _Reader(self.log)


def test_url_and_properties_keep_credentials_out_of_the_url():
    # Host, user and password are made up for the test.
    url = jdbc.jdbc_url("db.example", 5432, "readings_db")
    props = jdbc.connection_properties("user1", "made-up-secret", fetch_size=1000)
    assert url == "jdbc:postgresql://db.example:5432/readings_db"
    assert "user1" not in url and "made-up-secret" not in url
    assert props["fetchsize"] == "1000" and props["user"] == "user1"


def test_range_read_takes_bounds_from_min_and_max():
    s = _Session()
    props = jdbc.connection_properties("u", "p")
    jdbc.read_table_ranges(s, "jdbc:postgresql://h:1/d", "readings", "column4", props, num_partitions=10)
    bounds_call, read_call = s.log
    assert "MIN(column4)" in bounds_call[2] and "MAX(column4)" in bounds_call[2]
    assert read_call[2] == "readings"
    kw = read_call[3]
    assert kw["column"] == "column4" and kw["numPartitions"] == 10
    assert kw["lowerBound"] == "2025-01-01 00:00:00" and kw["upperBound"] == "2025-01-05 00:00:00"


def test_query_is_sent_whole_as_a_derived_table():
    s = _Session()
    jdbc.read_query(s, "jdbc:postgresql://h:1/d", "SELECT 1 AS x", {"user": "u"})
    assert s.log[0][2] == "(SELECT 1 AS x) AS horae_query"


def test_column_read_selects_one_column():
    s = _Session()
    jdbc.read_column(s, "jdbc:postgresql://h:1/d", "readings", "column3", {"user": "u"})
    assert ("select", ("column3",)) in s.log


def test_column_read_turns_nan_into_null(spark):
    rows = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c")], "column1 double, column3 string")
    s = _Session()
    s.read.jdbc = lambda *args, **kwargs: rows
    found = jdbc.read_column(s, "jdbc:postgresql://h:1/d", "readings", "column1", {"user": "u"})
    assert found.columns == ["column1"]
    assert sorted((r.column1 for r in found.collect()), key=str) == [1.0, None, None]


def test_batched_read_uses_one_connection_and_fetch_size():
    # The credentials are made up for the test.
    s = _Session()
    jdbc.read_batched(s, "h", 5432, "d", "u", "made-up-secret", "readings", fetch_size=1000)
    call = s.log[0]
    assert call[1] == "jdbc:postgresql://h:5432/d"
    assert "numPartitions" not in call[3] and call[3]["properties"]["fetchsize"] == "1000"
