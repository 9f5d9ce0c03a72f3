"""PSI and its histogram on hand-derived cases."""

from __future__ import annotations

import pytest

from digiscore.operators import drift


def _psi(spark, base, actual):
    b = spark.createDataFrame([("d", x) for x in base], "dt string, cdi int")
    a = spark.createDataFrame([("d", x) for x in actual], "dt string, cdi int")
    rows = drift.psi(drift.histogram(b, a)).collect()
    return rows[0] if rows else None


@pytest.mark.parametrize(
    "base,actual,value",
    [
        ([10, 20, 30], [10, 20, 30], 0.0),
        ([0, 0, 100, 100], [0, 100, 100, 100], 0.274652),
        ([10, 20], [10, 20, 99], 0.0),
        ([10, 20], [99], 13.122365),
        ([50, 50], [50, 51], 0.0),
    ],
)
def test_psi_cases(spark, base, actual, value):
    assert _psi(spark, base, actual)["psi"] == pytest.approx(value, abs=1e-6)


def test_dropped_counted(spark):
    r = _psi(spark, [10, 20], [10, 20, 99])
    assert (r["actual_in_range"], r["actual_dropped"], r["baseline_rows"]) == (2, 1, 2)


def test_no_baseline_no_row(spark):
    b = spark.createDataFrame([], "dt string, cdi int")
    a = spark.createDataFrame([("d", 1)], "dt string, cdi int")
    assert drift.psi(drift.histogram(b, a)).count() == 0


def test_histogram_has_every_bin_and_maximum_in_last(spark):
    b = spark.createDataFrame([("d", x) for x in [0, 0, 100, 100]], "dt string, cdi int")
    a = spark.createDataFrame([("d", x) for x in [0, 100, 100, 100]], "dt string, cdi int")
    rows = {r["bin"]: r for r in drift.histogram(b, a).collect()}
    assert sorted(rows) == list(range(10))
    assert rows[9]["expected_count"] == 2 and rows[9]["actual_count"] == 3
    assert rows[0]["lo_edge"] == 0.0 and rows[9]["hi_edge"] == 100.0
