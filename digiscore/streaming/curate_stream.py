"""Continuous curation: each arriving drop becomes its curated ``dt`` partition.

One stream per raw table. A drop may have any number of files, and some may
arrive late: every micro-batch adds a folder of its own to the partitions of the
drops it holds, and a replayed batch replaces only that folder. The checkpoint
records committed batches, so a restart resumes after the last one and every
row is curated exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import RAW_TABLES
from digiscore.operators.curation import curate, drop_counts
from digiscore.sources.warehouse import Warehouse
from digiscore.streaming.landing import by_header, read_drops


def _writer(warehouse: Warehouse, table: str, null_value: str | None):
    target = warehouse.curated(table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = by_header(batch, table, null_value).persist()  # listed once for its drops, then written
        try:
            days = sorted(r[0] for r in batch.select("ingest_date").distinct().collect())
            if days:
                target.add_batch(curate(table, batch).withColumn("dt", F.col("ingest_date")), days, batch_id)
        finally:
            batch.unpersist()

    return write_batch


def run_curation(
    spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str, tables=RAW_TABLES, null_value: str | None = None
) -> None:
    """Curate every drop that has arrived and stop (a scheduled run of the continuous job)."""
    queries = []
    for table in tables:
        q = (
            read_drops(spark, landing, table, null_value=null_value)
            .writeStream.foreachBatch(_writer(warehouse, table, null_value))
            .option("checkpointLocation", f"{checkpoint}/{table}")
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    for q in queries:
        q.awaitTermination()


def curated_drop_report(warehouse: Warehouse, tables=RAW_TABLES) -> DataFrame:
    """Rows and unparsable timestamps per table and curated drop."""
    parts = []
    for t in tables or ():
        cur = warehouse.curated(t).read().withColumn("ingest_date", F.col("dt"))
        parts.append(drop_counts(t, cur, by_drop=True))
    return reduce(lambda a, b: a.unionByName(b), parts)
