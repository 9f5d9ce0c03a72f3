"""The windowed multi-date feature build equals the single-date build on every date."""

from __future__ import annotations

from pyspark.sql import functions as F

from digiscore.config import FEATURE_COLUMNS, date_range, shift_date
from digiscore.operators import features
from digiscore.operators.features import build_feature_history, build_features
from digiscore.sources.raw import RawDrops
from helpers import normalise
from test_late_data import write_raw


import pytest


@pytest.mark.parametrize(
    "days",
    [
        ["2025-06-01", "2025-07-15", "2025-09-27", "2025-09-28"],
        ["2025-09-20", "2025-09-21", "2025-09-22"],
        ["2025-09-28"],
    ],
)
def test_history_equals_single_dates(spark, odd_dir, days):
    raw = RawDrops(spark, odd_dir)
    hist = build_feature_history(raw, days).cache()
    assert hist.count() == sum(build_features(raw, d).count() for d in days)
    for d in days:
        one = normalise([tuple(r) for r in build_features(raw, d).collect()], 9)
        many = normalise([tuple(r) for r in hist.where(hist.dt == d).select(*FEATURE_COLUMNS).collect()], 9)
        assert one == many, d
    hist.unpersist()


def test_more_customers_are_dealt_to_more_tasks(spark, scratch_dir, monkeypatch):
    write_raw(spark, scratch_dir, {"customers": [{"customer_id": f"C{i}", "ingest_date": "2025-03-01"} for i in range(60)]})
    monkeypatch.setattr(features, "CUSTOMERS_PER_TASK", 3)
    hist = build_feature_history(RawDrops(spark, scratch_dir), ["2025-03-01", "2025-03-02"])
    tasks = [r[0] for r in hist.select(F.spark_partition_id()).collect()]
    assert len(tasks) == 120
    assert len(set(tasks)) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write(spark, folder, name, cols, rows):
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_nan_and_infinity_leave_with_their_drop(spark, scratch_dir):
    from digiscore.config import RAW_COLUMNS

    # Made-up drops: one customer whose early trades carry NaN and infinite notionals.
    _write(spark, scratch_dir, "customers", (*RAW_COLUMNS["customers"], "ingest_date"),
           [("C1", "1", "2024-01-01", "B001", "1", "2025-01-01")])
    trades = [
        ("C1", "2025-01-01T10:00:00Z", "O1", "ETF", "NaN", "app", "2025-01-01"),
        ("C1", "2025-01-02T10:00:00Z", "O2", "ETF", "Infinity", "web", "2025-01-02"),
        ("C1", "2025-01-03T10:00:00Z", "O3", "ETF", "-inf", "web", "2025-01-03"),
        ("C1", "2025-03-15T10:00:00Z", "O4", "ETF", "100", "branch", "2025-03-15"),
        ("C1", "2025-04-20T10:00:00Z", "O5", "ETF", "300", "app", "2025-04-20"),
    ]
    _write(spark, scratch_dir, "trades", (*RAW_COLUMNS["trades"], "ingest_date"), trades)
    for name in ("statements", "channel_events", "tickets", "marketing"):
        _write(spark, scratch_dir, name, (*RAW_COLUMNS[name], "ingest_date"), [])
    raw = RawDrops(spark, scratch_dir)
    days = ["2025-01-01", "2025-01-02", "2025-03-31", "2025-04-01", "2025-04-02", "2025-04-03", "2025-04-20"]
    hist = {r["dt"]: r for r in build_feature_history(raw, days).collect()}
    for d in days:
        one = build_features(raw, d).first()
        many = hist[d]
        a, b = one["avg_notional_90d"], many["avg_notional_90d"]
        assert (a != a and b != b) or a == b, (d, a, b)  # NaN equals NaN here
        assert one["trades_total_90d"] == many["trades_total_90d"], d
    assert hist["2025-04-02"]["avg_notional_90d"] == float("-inf")  # NaN and +inf have left the window
    assert hist["2025-04-20"]["avg_notional_90d"] == 200.0


def test_a_huge_amount_leaves_no_trace_after_its_window(spark, scratch_dir):
    from digiscore.config import RAW_COLUMNS

    # Made-up drops: one huge notional among small ones, over several 90-day blocks.
    _write(spark, scratch_dir, "customers", (*RAW_COLUMNS["customers"], "ingest_date"),
           [("C1", "1", "2024-01-01", "B001", "1", "2025-01-01")])
    amounts = {"2025-01-01": "7", "2025-01-20": "1e17", "2025-04-10": "100", "2025-06-29": "50", "2025-07-15": "3", "2025-10-01": "9"}
    trades = [("C1", f"{d}T10:00:00Z", f"O{i}", "ETF", n, "app", d) for i, (d, n) in enumerate(amounts.items())]
    _write(spark, scratch_dir, "trades", (*RAW_COLUMNS["trades"], "ingest_date"), trades)
    for name in ("statements", "channel_events", "tickets", "marketing"):
        _write(spark, scratch_dir, name, (*RAW_COLUMNS[name], "ingest_date"), [])
    raw = RawDrops(spark, scratch_dir)
    for first in ("2025-01-01", "2025-03-05"):
        days = date_range(first, "2025-10-10")
        got = {r["dt"]: r["avg_notional_90d"] for r in build_feature_history(raw, days).collect()}
        assert got["2025-04-20"] == 100.0
        for d in days:
            held = [float(n) for t, n in amounts.items() if shift_date(d, -89) <= t <= d]
            assert got[d] == (sum(held) / len(held) if held else None), (first, d)


def test_history_reads_each_table_once(spark, odd_dir):
    plan = build_feature_history(RawDrops(spark, odd_dir), ["2025-09-27", "2025-09-28"])._jdf.queryExecution().executedPlan().toString()
    for name in ("trades", "channel_events", "tickets", "marketing", "statements", "customers"):
        assert plan.count(f"{name}.parquet") == 1, name
