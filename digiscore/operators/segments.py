"""Day-to-day segment stability: hysteresis, churn, sizes and transitions.

Hysteresis keeps yesterday's published segment when the new label differs but
the score moved by less than ``delta``; a move of exactly ``delta`` switches.
Yesterday is the published segment of the day before (not its label), so the
rule is recursive and dates are published in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digiscore.config import MODEL_INPUTS
from digiscore.functions.columns import zero_fill


def band_label(cdi: str | Column = "cdi", width: int = 20) -> Column:
    """Score band: cdi div width."""
    c = F.col(cdi) if isinstance(cdi, str) else cdi
    return F.floor(c / F.lit(width)).cast("int")


def apply_hysteresis(today: DataFrame, yesterday: DataFrame | None, delta: float) -> DataFrame:
    """Published segments of today.

    today: customer_id, cdi, label. yesterday: customer_id, cdi, segment (the
    published rows of the day before) or None when that day was not published.
    Only equal non-null ids match. Returns customer_id, cdi, segment, label.
    """
    if yesterday is None:
        return today.select("customer_id", "cdi", F.col("label").alias("segment"), "label")
    prev = yesterday.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("cdi").alias("cdi_prev"), F.col("segment").alias("segment_prev")
    )
    joined = today.join(prev, "customer_id", "left")
    keep = (
        F.col("segment_prev").isNotNull()
        & (F.col("segment_prev") != F.col("label"))
        & (F.abs(F.col("cdi") - F.col("cdi_prev")) < F.lit(float(delta)))
    )
    return joined.select(
        "customer_id",
        "cdi",
        F.when(keep, F.col("segment_prev")).otherwise(F.col("label")).cast("int").alias("segment"),
        "label",
    )


def carry_forward(labels: DataFrame, first_date: str, delta: float) -> DataFrame:
    """Closed form of day-by-day hysteresis over a whole history, for checking and fast backfills.

    labels: customer_id, dt, cdi, label for consecutive dates starting at
    ``first_date``. A customer's segment is the label of its latest reset
    date: the first date, a date whose previous day had no row, or a move of
    at least ``delta``.
    """
    w = Window.partitionBy("customer_id").orderBy("dt")
    prev_dt = F.lag("dt").over(w)
    prev_cdi = F.lag("cdi").over(w)
    expected_prev = F.date_format(F.date_sub(F.to_date("dt"), 1), "yyyy-MM-dd")
    reset = (
        (F.col("dt") == F.lit(first_date))
        | prev_dt.isNull()
        | (prev_dt != expected_prev)
        | (F.abs(F.col("cdi") - prev_cdi) >= F.lit(float(delta)))
    )
    marked = labels.where(F.col("customer_id").isNotNull()).withColumn("reset_label", F.when(reset, F.col("label")))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return marked.select(
        "customer_id", "dt", "cdi", F.last("reset_label", ignorenulls=True).over(upto).cast("int").alias("segment")
    )


def segment_sizes(segments: DataFrame, keys: list[str]) -> DataFrame:
    return segments.groupBy(*keys, "segment").agg(F.count(F.lit(1)).alias("customers"))


def shared_pairs(today: DataFrame, yesterday: DataFrame, keys: list[str]) -> DataFrame:
    """Customers present on both days (equal non-null id), with both segments.

    With ``keys`` = ["dt"], yesterday's rows must carry the dt of the day they
    are compared with (their own date plus one).
    """
    prev = yesterday.where(F.col("customer_id").isNotNull()).select(
        *keys, "customer_id", F.col("segment").alias("segment_prev")
    )
    return today.where(F.col("customer_id").isNotNull()).select(*keys, "customer_id", "segment").join(
        prev, [*keys, "customer_id"]
    )


def segment_churn(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """shared, changed and churn per key; no row without shared customers."""
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shared"),
        F.sum(F.when(F.col("segment") != F.col("segment_prev"), 1).otherwise(0)).cast("bigint").alias("changed"),
    ).withColumn("churn", F.col("changed") / F.col("shared"))


def segment_transitions(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("segment_prev", "segment").agg(F.count(F.lit(1)).alias("customers"))


def compare_deltas(labels: DataFrame, deltas: Sequence[int]) -> DataFrame:
    """(delta, changes, flip_flops, off_label): what each hysteresis delta does to a history.

    labels: customer_id, dt, cdi, label, at most one row per customer and date.
    ``changes`` counts customer-days whose segment differs from the day before,
    ``flip_flops`` the changes back to the segment of two days before, and
    ``off_label`` the days on which the segment is not the label. All deltas
    share one shuffle by customer.
    """
    w = Window.partitionBy("customer_id").orderBy("dt")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)

    def has_row(days_before: int) -> Column:
        day = F.date_format(F.date_sub(F.to_date("dt"), days_before), "yyyy-MM-dd")
        return F.coalesce(F.lag("dt", days_before).over(w) == day, F.lit(False))

    moves = labels.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "dt", "label", has_row(1).alias("has_1"), has_row(2).alias("has_2"),
        F.abs(F.col("cdi") - F.lag("cdi").over(w)).alias("move"),
    )
    published = moves.select(
        "*",
        *[
            F.last(F.when(~F.col("has_1") | (F.col("move") >= d), F.col("label")), ignorenulls=True).over(upto).alias(f"segment_{d}")
            for d in deltas
        ],
    )
    marked = published.select(
        *[
            c
            for d in deltas
            for s in [F.col(f"segment_{d}")]
            for changed in [F.col("has_1") & (s != F.lag(s).over(w))]
            for c in (
                changed.alias(f"changed_{d}"),
                (changed & F.col("has_2") & (s == F.lag(s, 2).over(w))).alias(f"back_{d}"),
                (s != F.col("label")).alias(f"off_{d}"),
            )
        ]
    )
    counts = marked.agg(*[F.count_if(F.col(c)).alias(c) for c in marked.columns])
    rows = [
        F.struct(
            F.lit(d).alias("delta"),
            F.col(f"changed_{d}").alias("changes"),
            F.col(f"back_{d}").alias("flip_flops"),
            F.col(f"off_{d}").alias("off_label"),
        )
        for d in deltas
    ]
    return counts.select(F.inline(F.array(*rows)))


def segment_personas(segments: DataFrame, features: DataFrame) -> DataFrame:
    """(segment, input, customers, mean, lift): each segment's average inputs against all customers'.

    ``lift`` is the distance from the overall mean in standard deviations, 0
    where all customers have the same value. Null and NaN count as 0.
    """
    values = features.select("customer_id", *[zero_fill(c).alias(c) for c in MODEL_INPUTS])
    wide = segments.join(values, "customer_id").rollup("segment").agg(
        F.grouping("segment").alias("overall"),
        F.count(F.lit(1)).alias("customers"),
        *[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread")).alias(c) for c in MODEL_INPUTS],
    )
    inputs = [F.struct(F.lit(c).alias("input"), F.col(f"{c}.mean").alias("mean"), F.col(f"{c}.spread").alias("spread")) for c in MODEL_INPUTS]
    long = wide.select("segment", "overall", "customers", F.inline(F.array(*inputs)))
    everyone = F.max(F.when(F.col("overall") == 1, F.struct("mean", "spread"))).over(Window.partitionBy("input"))
    lift = F.when(F.col("everyone.spread") > 0, (F.col("mean") - F.col("everyone.mean")) / F.col("everyone.spread"))
    return (
        long.withColumn("everyone", everyone)
        .where("overall = 0")
        .select("segment", "input", "customers", "mean", F.coalesce(lift, F.lit(0.0)).alias("lift"))
    )
