import datetime as dt
import math

import pytest
from compare import assert_same_rows, duck

from horae.plans import reconciliation as R

READING = "column1 double, column2 double, column3 string, column4 timestamp_ntz"
TIME = dt.datetime(2025, 1, 5, 12, 0, 0, 250_000)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_against_sql(spark, data_dir, folder):
    assert_same_rows(R.export_reconciliation(spark, f"{data_dir}/{folder}"), duck(f"{data_dir}/{folder}", R.EXPORT_RECONCILIATION_SQL), digits=17)


def test_labels_survive_and_known_losses_are_listed(spark, scratch):
    """Labels made up to trouble a CSV reader."""
    labels = ["a,b", '"', 'x""y"', " pad ", "\ttab\t", "two\nlines", "two\r\nlines", "re\rturn", "\n", "back\\slash\\", "\\", "#no comment", "'", "　", "é", "column3", "NAN"]
    kept = [(0.1 + 0.2, -1e-300, label, TIME) for label in labels] + [(None, 1.7976931348623157e308, None, None)] * 2
    assert R.reconcile_export(spark.createDataFrame(kept, READING), f"{scratch}/out").collect() == []
    late = TIME.replace(microsecond=250_999)
    lost = [(1.0, 2.0, "NA", TIME), (1.0, 2.0, "", TIME), (math.inf, 2.0, "c", TIME), (3.0, 3.0, "d", late), (3.0, 3.0, "d", TIME)]
    found = {tuple(r) for r in R.reconcile_export(spark.createDataFrame(lost, READING), f"{scratch}/out").collect()}
    assert found == {
        (1.0, 2.0, "NA", TIME, 1, 0), (1.0, 2.0, "", TIME, 1, 0), (1.0, 2.0, None, TIME, 0, 2), (math.inf, 2.0, "c", TIME, 1, 0),
        (None, 2.0, "c", TIME, 0, 1), (3.0, 3.0, "d", late, 1, 0), (3.0, 3.0, "d", TIME, 1, 2),
    }
