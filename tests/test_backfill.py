"""The daily job over several dates: curation comes first, and a rerun changes nothing."""

from __future__ import annotations

import random

from digiscore.config import FEATURE_COLUMNS, RAW_COLUMNS, RAW_TABLES
from digiscore.operators.curation import curate
from digiscore.operators.features import build_features
from digiscore.plans.jobs import DailyJob
from helpers import normalise

DAYS = ["2025-03-01", "2025-03-02", "2025-03-03"]
# Made-up values for the columns that the features read; all others stay empty.
VALUES = {
    "has_robo_advice": ["0", "1"], "channel": ["app", "web", "branch"], "notional": ["10", "250.5"], "event": ["login", "webinar_attended"],
    "delivery_mode": ["electronic", "paper"], "resolved_via": ["chat", "phone"],
}


def write_drops(spark, folder: str) -> None:
    draw = random.Random(3)
    for table in RAW_TABLES:
        columns = [*RAW_COLUMNS[table], "ingest_date"]
        rows = []
        for day in DAYS:
            for i in range(40):
                for _ in range(1 if table == "customers" else draw.randrange(4)):
                    row = {c: draw.choice(VALUES[c]) if c in VALUES else None for c in columns}
                    row |= {"customer_id": f"C{i:02}", "ingest_date": day}
                    rows.append(tuple(row[c] for c in columns))
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def test_training_rows_leave_no_feature_partitions(spark, scratch_dir):
    write_drops(spark, f"{scratch_dir}/raw")
    job = DailyJob(spark, f"{scratch_dir}/raw", f"{scratch_dir}/warehouse")
    job.build_features(DAYS[0])
    computed = job.feature_rows(DAYS)
    assert job.warehouse.features.dates() == DAYS[:1]
    want = normalise(computed.select("dt", *FEATURE_COLUMNS).collect())
    assert normalise(job.build_feature_history(DAYS).select("dt", *FEATURE_COLUMNS).collect()) == want
