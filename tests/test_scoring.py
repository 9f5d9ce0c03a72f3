"""Score formula cases derived by hand, including rounding ties."""

from __future__ import annotations

import math

import pytest

from digiscore.functions.scoring import with_score

COLS = (
    "pct_trades_digital_90d double, app_logins_30d double, e_statement_flag double, robo_advice_flag double, "
    "webinars_90d double, pct_tickets_resolved_digital_90d double"
)


def _score(spark, rows, extra_alerts=None):
    schema = COLS + (", alerts_enabled_flag double" if extra_alerts is not None else "")
    data = [r + ((extra_alerts,) if extra_alerts is not None else ()) for r in rows]
    return [r["cdi"] for r in with_score(spark.createDataFrame(data, schema)).collect()]


def test_sample_customers(spark):
    # Three hand-made customers: full digital, trade-only digital, paperless with one web login.
    rows = [(1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (1.0, 0.0, 0.0, 0.0, 0.0, 0.0), (0.0, 1.0, 1.0, 0.0, 1.0, 1.0)]
    assert _score(spark, rows) == [63, 20, 31]


@pytest.mark.parametrize(
    "row,cdi",
    [
        ((0.0, 0.0, 0.0, 0.0, 0.0, 0.0), 0),
        ((0.0, 0.0, 0.0, 0.0, 1.0, 0.0), 2),  # 2.5 rounds half to even
        ((0.0, 0.0, 0.0, 0.0, 3.0, 0.0), 8),
        ((0.0, 30.0, 0.0, 0.0, 0.0, 0.0), 20),
        ((0.0, 300.0, 0.0, 0.0, 0.0, 0.0), 20),
        ((1.0, 30.0, 1.0, 1.0, 4.0, 1.0), 90),
        ((0.0, None, 0.0, 0.0, 0.0, 0.0), 0),
        ((0.0, math.nan, 0.0, 0.0, 0.0, 0.0), 0),
    ],
)
def test_cases(spark, row, cdi):
    assert _score(spark, [row]) == [cdi]


def test_alerts_column_counts_when_present(spark):
    assert _score(spark, [(1.0, 30.0, 1.0, 1.0, 4.0, 1.0)], extra_alerts=1.0) == [100]


def test_rint_agrees_with_python_round_on_ties(spark):
    webinars = [float(w) for w in range(0, 9)]
    rows = [(0.0, 0.0, 0.0, 0.0, w, 0.0) for w in webinars]
    expected = [int(round(100 * (0.2 * (0.5 * min(1.0, w / 4.0) + 0.5 * 0.0)))) for w in webinars]
    assert _score(spark, rows) == expected
