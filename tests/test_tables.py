"""Dated tables replace only their own date; CSV round trips keep text exact; curation reruns are local."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from digiscore import schemas
from digiscore.plans.jobs import DailyJob
from digiscore.sources.raw import MissingInputError, RawDrops
from digiscore.sources.tables import DatedTable


def test_overwrite_replaces_only_its_date(spark, scratch_dir):
    t = DatedTable(spark, f"{scratch_dir}/t", schemas.CDI_DAILY, fmt="csv")
    t.write(spark.createDataFrame([("A", "2025-01-01", 1)], schemas.CDI_DAILY), "2025-01-01")
    t.write(spark.createDataFrame([("B", "2025-01-02", 2)], schemas.CDI_DAILY), "2025-01-02")
    t.write(spark.createDataFrame([("C", "2025-01-02", 3)], schemas.CDI_DAILY), "2025-01-02")
    got = sorted(tuple(r) for r in t.read().collect())
    assert got == [("A", "2025-01-01", 1, "2025-01-01"), ("C", "2025-01-02", 3, "2025-01-02")]
    assert t.dates() == ["2025-01-01", "2025-01-02"]
    assert t.read_day("2025-01-03") is None


def test_csv_keeps_ids_exact(spark, scratch_dir):
    ids = ["007", " C1", "C2 ", "NA", "", None, "a,b", 'q"t']
    t = DatedTable(spark, f"{scratch_dir}/t", schemas.CDI_DAILY, fmt="csv")
    df = spark.createDataFrame([(i, "2025-01-01", n) for n, i in enumerate(ids)], schemas.CDI_DAILY).repartition(3)
    t.write(df, "2025-01-01")
    back = sorted((r["cdi"], r["customer_id"]) for r in t.read_day("2025-01-01").collect())
    assert back == list(enumerate(ids))


def test_curate_rerun_is_local(spark, sf001):
    job = DailyJob(spark, sf001)
    job.curate(["2025-09-27", "2025-09-28"])
    before = job.warehouse.curated("trades").read(["2025-09-27"]).count()
    rep = job.curate_day("2025-09-28").collect()
    assert len(rep) == 7
    assert job.warehouse.curated("trades").read(["2025-09-27"]).count() == before
    ts = dict(job.warehouse.curated("trades").read(["2025-09-28"]).dtypes)["ts"]
    assert ts == "timestamp"


def test_missing_input_fails(spark, sf001, scratch_dir):
    raw = RawDrops(spark, scratch_dir)
    with pytest.raises(MissingInputError):
        raw.drop("customers", "2025-09-28")


def test_csv_landing_layout(spark, scratch_dir):
    base = f"{scratch_dir}/landing/ingest_date=2025-01-01"
    import os

    os.makedirs(base)
    # made-up rows for the test
    with open(f"{base}/customers.csv", "w") as fh:
        fh.write("has_robo_advice,customer_id,kyc_completed_digital,onboard_date,primary_branch_id\n1,C1,1,2024-01-01,B001\n")
    raw = RawDrops(spark, f"{scratch_dir}/landing")
    row = raw.drop("customers", "2025-01-01").first()
    assert row["customer_id"] == "C1" and row["has_robo_advice"] == "1" and row["ingest_date"] == "2025-01-01"


def test_command_line_curates_a_range(spark, sf001, scratch_dir):
    from digiscore.__main__ import main
    from digiscore.sources.warehouse import Warehouse

    main(["curate", "--raw", sf001, "--warehouse", f"{scratch_dir}/wh", "--start", "2025-09-26", "--end", "2025-09-28"])
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    assert wh.curated("channel_events").dates() == ["2025-09-26", "2025-09-27", "2025-09-28"]
    assert spark.table("cdi_daily").count() == 0
