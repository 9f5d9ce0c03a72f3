"""Reruns: reports follow a changed input, histories grow backwards, segments are read from either format."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from digiscore import schemas
from digiscore.config import RAW_TABLES, Calendar
from digiscore.functions.scoring import next_best_step, with_score
from digiscore.plans.history import publish_segments, published_pair
from digiscore.plans.jobs import report_job
from digiscore.plans.segment_reports import segment_sizes_day
from digiscore.sources.tables import DatedTable

CAL = Calendar(history_start="2025-09-27")


def test_reports_follow_an_input_that_changes_under_the_same_path(spark, sf001, scratch_dir):
    for table in RAW_TABLES:
        if table != "customers":
            os.symlink(f"{sf001}/{table}.parquet", f"{scratch_dir}/{table}.parquet")
    customers = spark.read.parquet(f"{sf001}/customers.parquet")

    def total() -> int:
        return segment_sizes_day(spark, scratch_dir, CAL).agg(F.sum("customers")).first()[0]

    path = f"{scratch_dir}/customers.parquet"
    customers.where("customer_id < 'C000000100'").write.parquet(path)
    few, first = total(), report_job(spark, scratch_dir).warehouse.root
    assert report_job(spark, scratch_dir).warehouse.root == first
    customers.where("customer_id >= 'C000000100'").write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)
    assert report_job(spark, scratch_dir).warehouse.root != first
    assert total() > few > 0


def test_later_days_follow_when_a_history_is_extended_backwards(spark, scratch_dir):
    target = DatedTable(spark, scratch_dir, schemas.CDI_SEGMENTS_DAILY, fmt="csv")
    scores = {"2025-09-01": 39, "2025-09-02": 41, "2025-09-03": 42}

    def labels(day: str):
        return spark.createDataFrame([("A", scores[day], scores[day] // 20)], "customer_id string, cdi int, label int")

    publish_segments(target, ["2025-09-02", "2025-09-03"], labels, 10)
    out = publish_segments(target, list(scores), labels, 10)
    assert [r.segment for r in out.orderBy("dt").collect()] == [1, 1, 1]


def test_segments_are_read_once_from_csv_or_parquet(spark, scratch_dir):
    csv = DatedTable(spark, scratch_dir, schemas.CDI_SEGMENTS_DAILY, fmt="csv")
    rows = spark.createDataFrame([("007", 10, 0), ("NA", 50, 2)], "customer_id string, cdi int, segment int")
    DatedTable(spark, scratch_dir, csv.schema).write(rows, "2025-09-02")
    assert sorted(r.customer_id for r in published_pair(csv, "2025-09-02").collect()) == ["007", "NA"]
    rows.write.mode("append").option("header", True).csv(csv.partition_path("2025-09-02"))
    assert sorted(r.customer_id for r in published_pair(csv, "2025-09-02").collect()) == ["007", "NA"]
    assert published_pair(csv, "2025-09-05").count() == 0


def test_a_flag_too_large_for_a_score_leaves_the_other_rows_alone(spark):
    inputs = "pct_trades_digital_90d double, app_logins_30d long, e_statement_flag double, robo_advice_flag double, webinars_90d long, pct_tickets_resolved_digital_90d double"
    rows = [("A", 0.0, 0, 0.0, 1e12, 0, 0.0), ("B", None, 0, 0.0, 0.0, 0, 0.0), ("C", 1.0, 30, 1.0, 1.0, 4, 1.0)]
    features = spark.createDataFrame(rows, f"customer_id string, {inputs}")
    assert [r.cdi for r in with_score(features).orderBy("customer_id").collect()] == [None, 0, 90]
    steps = {r.customer_id: (r.step, r.cdi_after) for r in next_best_step(features).collect()}
    assert steps == {"A": (None, None), "B": ("trades", 20), "C": (None, 90)}
