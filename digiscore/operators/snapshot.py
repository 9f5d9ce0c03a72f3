"""The customer master as of a run date.

A customer's record for date D is its row from the latest drop up to D. When
that drop holds several different rows for the id, the greatest one wins,
comparing has_robo_advice, then kyc_completed_digital, onboard_date and
primary_branch_id in code-point order with null lowest (Spark's struct
ordering). Ids that are null or blank after trimming are rejected; ids are
compared as exact text.

Both forms are plain aggregations with map-side partial aggregation, so a
customer that is delivered very often never lands whole in one task before it
is reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digiscore.functions.columns import is_blank

SNAPSHOT_COLUMNS = (
    "customer_id",
    "kyc_completed_digital",
    "onboard_date",
    "primary_branch_id",
    "has_robo_advice",
    "ingest_date",
)

# Tie-break order between different rows of one id in one drop.
TIE_BREAK = ("has_robo_advice", "kyc_completed_digital", "onboard_date", "primary_branch_id")


def valid_customer_rows(customers: DataFrame) -> DataFrame:
    return customers.where(~is_blank("customer_id"))


def customer_snapshot(customers: DataFrame, run_date: str) -> DataFrame:
    """One row per customer id: its latest record delivered up to ``run_date``."""
    rows = valid_customer_rows(customers.where(F.col("ingest_date") <= F.lit(run_date)))
    best = F.max(F.struct("ingest_date", *TIE_BREAK)).alias("r")
    return rows.groupBy("customer_id").agg(best).select(
        "customer_id",
        "r.kyc_completed_digital",
        "r.onboard_date",
        "r.primary_branch_id",
        "r.has_robo_advice",
        "r.ingest_date",
    )


def snapshot_sizes(customers: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Number of snapshot rows per run date, from each customer's first valid drop."""
    dates = sorted(set(run_dates))
    firsts = (
        valid_customer_rows(customers.where(F.col("ingest_date") <= F.lit(dates[-1])))
        .groupBy("customer_id")
        .agg(F.min("ingest_date").alias("first_drop"))
        .groupBy("first_drop")
        .count()
    )
    # At most one row per drop date survives the second aggregation.
    wanted = F.array(*[F.lit(d) for d in dates])
    return (
        firsts.select(F.explode(F.filter(wanted, lambda d: d >= F.col("first_drop"))).alias("dt"), "count")
        .groupBy("dt")
        .agg(F.sum("count").alias("rows"))
    )
