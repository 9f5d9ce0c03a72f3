"""Hysteresis boundaries, recursion, churn and the closed form of a carried-forward history."""

from __future__ import annotations

from pyspark.sql import functions as F

from digiscore.operators.segments import apply_hysteresis, carry_forward, segment_churn, shared_pairs
from digiscore.plans.history import publish_segments
from digiscore.sources.tables import DatedTable
from digiscore import schemas


def _one(spark, prev_seg, prev_cdi, label, cdi, delta=10.0):
    today = spark.createDataFrame([("C1", cdi, label)], "customer_id string, cdi int, label int")
    y = None
    if prev_seg is not None:
        y = spark.createDataFrame([("C1", prev_cdi, prev_seg)], "customer_id string, cdi int, segment int")
    return apply_hysteresis(today, y, delta).first()["segment"]


def test_boundaries(spark):
    assert _one(spark, 1, 50, 2, 59) == 1
    assert _one(spark, 1, 50, 2, 60) == 2
    assert _one(spark, 1, 50, 2, 41) == 1
    assert _one(spark, 1, 50, 2, 40) == 2
    assert _one(spark, 1, 50, 1, 90) == 1
    assert _one(spark, 1, None, 2, 50) == 2
    assert _one(spark, None, None, 2, 50) == 2


def test_delta_zero_disables(spark):
    assert _one(spark, 1, 50, 2, 51, delta=0.0) == 2


def test_recursive_over_days(spark, scratch_dir):
    days = ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04"]
    scores = dict(zip(days, [(50, 1), (59, 2), (68, 2), (77, 2)]))
    target = DatedTable(spark, f"{scratch_dir}/seg", schemas.CDI_SEGMENTS_DAILY, fmt="csv")

    def labels_of(day):
        cdi, label = scores[day]
        return spark.createDataFrame([("C1", cdi, label)], "customer_id string, cdi int, label int")

    out = publish_segments(target, days, labels_of, 10.0).orderBy("dt").collect()
    assert [r["segment"] for r in out] == [1, 1, 1, 1]


def test_gap_day_starts_from_label(spark, scratch_dir):
    target = DatedTable(spark, f"{scratch_dir}/seg", schemas.CDI_SEGMENTS_DAILY, fmt="csv")
    target.write(spark.createDataFrame([("C1", 50, 1)], "customer_id string, cdi int, segment int"), "2025-01-01")
    today = spark.createDataFrame([("C1", 52, 2)], "customer_id string, cdi int, label int")
    out = publish_segments(target, ["2025-01-03"], lambda d: today, 10.0, fresh_start=False)
    assert out.first()["segment"] == 2


def test_closed_form_equals_sequential(spark, scratch_dir):
    import random

    rng = random.Random(7)
    days = [f"2025-02-{d:02d}" for d in range(1, 9)]
    rows = []
    for c in range(40):
        start = rng.randrange(0, 4)
        cdi = rng.randrange(0, 100)
        for d in days[start:]:
            cdi = max(0, min(100, cdi + rng.choice([-12, -10, -9, -3, 0, 4, 9, 10, 15])))
            rows.append((f"C{c:03d}", d, cdi, cdi // 20))
    labels = spark.createDataFrame(rows, "customer_id string, dt string, cdi int, label int")
    target = DatedTable(spark, f"{scratch_dir}/seg", schemas.CDI_SEGMENTS_DAILY, fmt="csv")
    seq = publish_segments(
        target, days, lambda d: labels.where(F.col("dt") == d).select("customer_id", "cdi", "label"), 10.0
    )
    closed = carry_forward(labels, days[0], 10.0)
    a = sorted(tuple(r) for r in seq.select("customer_id", "dt", "cdi", "segment").collect())
    b = sorted(tuple(r) for r in closed.select("customer_id", "dt", "cdi", "segment").collect())
    assert a == b


def test_churn(spark):
    prev = spark.createDataFrame(
        [("A", "d", 0), ("B", "d", 1), ("C", "d", 2), ("D", "d", 3), ("X", "d", 1), (None, "d", 1)],
        "customer_id string, dt string, segment int",
    )
    today = spark.createDataFrame(
        [("A", "d", 0), ("B", "d", 1), ("C", "d", 2), ("D", "d", 0), ("N", "d", 2), (None, "d", 3)],
        "customer_id string, dt string, segment int",
    )
    r = segment_churn(shared_pairs(today, prev, ["dt"]), ["dt"]).first()
    assert (r["shared"], r["changed"], r["churn"]) == (4, 1, 0.25)
    none = segment_churn(shared_pairs(today.where("customer_id = 'N'"), prev, ["dt"]), ["dt"])
    assert none.count() == 0
