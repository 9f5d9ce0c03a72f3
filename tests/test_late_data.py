"""Late rows: a late drop, restated scores, and events around other events. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from digiscore.config import RAW_COLUMNS, RAW_TABLES
from digiscore.operators.event_windows import count_around
from digiscore.plans.jobs import DailyJob
from digiscore.plans.late_drops import dependent_dates, history_changes, publish_band_segments, take_in_drop
from digiscore.plans.restatement import restated_scores
from digiscore.sources.raw import RawDrops
from helpers import normalise

DAYS = [f"2025-03-{d:02}" for d in range(1, 7)]
LATE = "2025-03-03"


def write_raw(spark, folder: str, rows: dict[str, list[dict]]) -> None:
    for table in RAW_TABLES:
        columns = [*RAW_COLUMNS[table], "ingest_date"]
        values = [tuple(r.get(c) for c in columns) for r in rows.get(table, [])]
        spark.createDataFrame(values, ", ".join(f"{c} string" for c in columns)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
        spark.catalog.refreshByPath(f"{folder}/{table}.parquet")


def test_a_late_drop_leaves_the_history_as_if_it_had_come_in_time(spark, scratch_dir):
    draw = random.Random(5)
    rows = {"customers": [{"customer_id": f"C{i}", "has_robo_advice": "0", "ingest_date": DAYS[i % 4]} for i in range(12)]}
    rows["channel_events"] = [{"customer_id": f"C{draw.randrange(12)}", "event": "login", "ingest_date": draw.choice(DAYS)} for _ in range(400)]
    rows["trades"] = [{"customer_id": f"C{draw.randrange(6)}", "channel": draw.choice(["app", "branch"]), "ingest_date": draw.choice(DAYS)} for _ in range(60)]
    in_time = {t: [r for r in found if r["ingest_date"] != LATE] for t, found in rows.items()}
    raw, jobs = f"{scratch_dir}/raw", {}
    for name, given in (("late", in_time), ("whole", rows)):
        write_raw(spark, raw, given)
        jobs[name] = job = DailyJob(spark, raw, f"{scratch_dir}/{name}")
        job.curate_missing(DAYS[-1])
        job.score_history(DAYS[1:], job.curated())
        publish_band_segments(job, job.warehouse.segments, DAYS[1:])
    job = jobs["late"]
    published = job.warehouse.segments
    published.read().write.parquet(f"{scratch_dir}/before")
    early = published.partition_path(DAYS[1]).removeprefix("file:")
    files = sorted(os.listdir(early))

    assert take_in_drop(job, LATE, published) == DAYS[2:]
    assert sorted(os.listdir(early)) == files
    for table in ("features", "cdi_daily", "segments"):
        late, whole = (normalise([tuple(r) for r in getattr(j.warehouse, table).read().collect()], 9) for j in (job, jobs["whole"]))
        assert late == whole
    changes = {r.dt: r for r in history_changes(spark.read.parquet(f"{scratch_dir}/before"), published.read()).collect()}
    assert tuple(changes[DAYS[1]])[2:] == (0, 0, 0)
    assert changes[LATE].new_customers == 3 and changes[LATE].score_changes > 0

    published.read().write.parquet(f"{scratch_dir}/after")
    take_in_drop(job, LATE, published)
    again = history_changes(spark.read.parquet(f"{scratch_dir}/after"), published.read()).collect()
    assert all(tuple(r)[2:] == (0, 0, 0) for r in again)


def test_only_dates_that_read_a_drop_depend_on_it():
    published = ["2025-01-01", "2025-01-02", "2025-04-01", "2025-04-02"]
    assert dependent_dates({"trades"}, "2025-01-02", published) == ["2025-01-02", "2025-04-01"]  # 90 drops, its own included
    assert dependent_dates({"trades", "statements"}, "2025-01-02", published) == published[1:]
    assert dependent_dates({"auth_events"}, "2025-01-02", published) == []


def test_a_late_row_changes_one_restated_score(spark, scratch_dir):
    rows = {"customers": [{"customer_id": c, "ingest_date": "2025-03-01"} for c in "ABC"]}
    login = {"event": "login", "customer_id": "A"}
    rows["channel_events"] = [
        {**login, "ts": "2025-03-02T10:00:00Z", "ingest_date": "2025-03-02"},
        *[{**login, "customer_id": "B", "ts": "2025-03-03T23:59:59Z", "ingest_date": "2025-03-05"}] * 3,  # late
        {**login, "customer_id": "C", "ts": "2025-03-04T00:00:00Z", "ingest_date": "2025-03-04"},  # after the report date
        {**login, "customer_id": "C", "ts": "2025-03-01T00:00:00Z", "ingest_date": "2025-03-09"},  # beyond what was delivered
        {**login, "customer_id": "C", "ts": "no time", "ingest_date": "2025-03-03"},
    ]
    write_raw(spark, scratch_dir, rows)
    got = {r.customer_id: tuple(r)[1:] for r in restated_scores(RawDrops(spark, scratch_dir), "2025-03-03", "2025-03-06").collect()}
    assert got == {"A": (1, 1, 0), "B": (0, 2, 3), "C": (1, 1, 0)}


def test_counts_around_moments_match_all_pairs(spark):
    draw, start = random.Random(7), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=12 * i) for i in range(20)]  # coarse, so that many fall on a window's ends
    moments = sorted({(draw.choice("AB"), draw.choice("xyz"), draw.choice(times)) for _ in range(25)}) + [("D", "x", times[3])]
    events = [(draw.choice("ABC"), draw.choice(times)) for _ in range(300)] + [("A", times[4])] * 50
    got = count_around(
        spark.createDataFrame(moments, "customer_id string, campaign string, t timestamp"),
        spark.createDataFrame(events, "customer_id string, t timestamp").withColumn("n", F.lit(9)), 3,
    )
    span, want = dt.timedelta(days=3), set()
    for c, campaign, t in moments:
        own = [e for k, e in events if k == c]
        want.add((c, campaign, t.replace(tzinfo=None), sum(t - span <= e < t for e in own), sum(t < e <= t + span for e in own)))
    assert {tuple(r) for r in got.collect()} == want
