"""The customer master merge: equals the snapshot, resumes after a stop, ignores reapplied drops."""

from __future__ import annotations

from digiscore.config import date_range
from digiscore.operators.snapshot import SNAPSHOT_COLUMNS, customer_snapshot
from digiscore.sources.raw import RawDrops
from digiscore.streaming.master_upsert import CustomerMaster


def _rows(df):
    return sorted(tuple(r) for r in df.select(*SNAPSHOT_COLUMNS).collect())


def test_merge_resume_and_reapply(spark, odd_dir, scratch_dir):
    drops = RawDrops(spark, odd_dir).table("customers")
    days = date_range("2025-06-01", "2025-09-28")
    master = CustomerMaster(spark, f"{scratch_dir}/master")
    master.merge(drops, days[:40], drops_per_merge=7)  # a run that stopped after 40 drops
    assert master.merged_drops()[-1] == days[39]
    final = master.merge(drops, days, drops_per_merge=25)
    want = _rows(customer_snapshot(drops, days[-1]))
    assert _rows(final) == want
    assert _rows(master.reapply(drops, days[10])) == want
    assert _rows(master.reapply(drops, days[-1])) == want


def test_one_drop_at_a_time_equals_batches(spark, sf001, scratch_dir):
    drops = RawDrops(spark, sf001).table("customers")
    days = date_range("2025-09-20", "2025-09-28")
    one = CustomerMaster(spark, f"{scratch_dir}/one").merge(drops, days, drops_per_merge=1)
    many = CustomerMaster(spark, f"{scratch_dir}/many").merge(drops, days, drops_per_merge=9)
    assert _rows(one) == _rows(many)
