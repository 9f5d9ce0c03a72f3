"""Per-customer daily login counts kept up to date as channel events arrive.

Each micro-batch is reduced to (ingest_date, customer_id, logins) partial
counts and written under its batch id, replacing that batch's earlier output,
so a replayed batch is never counted twice; the current counts are the sum of
the partials. A late row counts under its own drop whatever its event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import LOGIN_EVENT
from digiscore.streaming.landing import by_header, read_drops


def _partials(out: str, null_value: str | None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (
            by_header(batch, "channel_events", null_value)
            .where((F.col("event") == F.lit(LOGIN_EVENT)) & F.col("customer_id").isNotNull())
            .groupBy("ingest_date", "customer_id")
            .agg(F.count(F.lit(1)).alias("logins"))
        )
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write_batch


def run_login_counts(spark: SparkSession, landing: str, out: str, checkpoint: str, null_value: str | None = None) -> None:
    q = (
        read_drops(spark, landing, "channel_events", null_value=null_value)
        .writeStream.foreachBatch(_partials(out, null_value))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def login_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: one row per ingest_date and customer_id."""
    partials = spark.read.schema("ingest_date string, customer_id string, logins long, batch_id long").parquet(out)
    return partials.groupBy("ingest_date", "customer_id").agg(F.sum("logins").alias("logins"))
