"""The current customer table, kept by merging customer drops in date order.

Each merge resolves the incoming drops to one record per id (as the customer
snapshot does), then keeps, per id, the newer of the current and incoming
record (by drop date, then the snapshot's tie-break), so reapplying a drop
that was already merged changes nothing. Every merge writes a new version of
the table and the list of drops merged so far; a restart merges the drops that
are not on the list, however late they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.operators.snapshot import SNAPSHOT_COLUMNS, TIE_BREAK, customer_snapshot
from digiscore.sources.tables import list_children, path_exists, read_text, write_text

#: File in a complete version that lists the merged drops.
MERGED = "_MERGED"


class CustomerMaster:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        """Folders of the complete versions, oldest first."""
        names = [n for n in list_children(self.spark, self.root) if n.startswith("version=")]
        return [n for n in names if path_exists(self.spark, f"{self.root}/{n}/{MERGED}")]

    def merged_drops(self) -> list[str]:
        """Dates of the drops that the current table holds."""
        done = self.versions()
        return read_text(self.spark, f"{self.root}/{done[-1]}/{MERGED}").split() if done else []

    def current(self) -> DataFrame | None:
        v = self.versions()
        if not v:
            return None
        return self.spark.read.parquet(f"{self.root}/{v[-1]}")

    def merge(self, drops: DataFrame, days: Sequence[str], drops_per_merge: int = 1) -> DataFrame:
        """Merge the given drops (customers rows of those dates) in order; returns the current table.

        A date without rows does not count as merged: its drop may still arrive.
        """
        merged_drops = self.merged_drops()
        wanted = [d for d in days if d not in set(merged_drops)]
        pending = sorted(r[0] for r in drops.where(F.col("ingest_date").isin(wanted)).select("ingest_date").distinct().collect())
        for i in range(0, len(pending), max(1, drops_per_merge)):
            chunk = pending[i : i + drops_per_merge]
            incoming = customer_snapshot(drops.where(F.col("ingest_date").isin(chunk)), chunk[-1])
            current = self.current()
            merged = incoming if current is None else _newer(current, incoming)
            merged_drops = sorted([*merged_drops, *chunk])
            version = f"{self.root}/version={len(self.versions()) + 1:06d}"
            merged.write.mode("overwrite").parquet(version)
            write_text(self.spark, f"{version}/{MERGED}", "\n".join(merged_drops))
        cur = self.current()
        if cur is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))
        return cur

    def reapply(self, drops: DataFrame, day: str) -> DataFrame:
        """Merge one drop again into the current table (an idempotent no-op for merged drops)."""
        incoming = customer_snapshot(drops.where(F.col("ingest_date") == day), day)
        return _newer(self.current(), incoming)


def _newer(current: DataFrame, incoming: DataFrame) -> DataFrame:
    rank = F.struct("ingest_date", *TIE_BREAK)
    both = current.select(*SNAPSHOT_COLUMNS).unionByName(incoming.select(*SNAPSHOT_COLUMNS))
    best = both.groupBy("customer_id").agg(F.max(F.struct(rank.alias("k"), *[F.col(c) for c in SNAPSHOT_COLUMNS if c != "customer_id"])).alias("r"))
    return best.select("customer_id", *[F.col(f"r.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "customer_id"])


def customer_master_upsert(spark: SparkSession, sf_dir: str, cal=None, drops_per_merge: int = 30) -> DataFrame:
    """Merge every customer drop of the span, in order, into the current customer table.

    Drops are merged ``drops_per_merge`` at a time (the result equals merging
    them one by one); the table lives in the session's workspace and a rerun
    continues after the newest merged drop.
    """
    from digiscore.config import Calendar
    from digiscore.session import workspace
    from digiscore.sources.raw import RawDrops

    cal = cal or Calendar()
    master = CustomerMaster(spark, f"{workspace(spark, sf_dir)}/customer_master")
    drops = RawDrops(spark, sf_dir).slice("customers", cal.span_start, cal.run_date)
    return master.merge(drops, cal.span_dates(), drops_per_merge).select(*SNAPSHOT_COLUMNS)
