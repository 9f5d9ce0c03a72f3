"""Population Stability Index of scores against a baseline, per date.

Ten equal-width bins span the baseline's range [lo, hi] (lo - 0.5 and hi + 0.5
when it is a single value); bins are closed on the left and the last one also
holds hi. Values of the actual sample outside the range are dropped from its
counts and its total. Shares are count / max(total, 1) and

    psi = sum over bins of (a - e) * ln((a + eps) / (e + eps))

with eps only inside the logarithm.

Everything is keyed by ``dt``: the baseline of date d is the sample it is
compared with (yesterday's scores for drift). The per-date bounds are one row
per date, so the bounds join never grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digiscore.config import MonitorConfig


def baseline_bounds(baseline: DataFrame, value: str = "cdi") -> DataFrame:
    """One row per dt: lo and hi of the baseline (widened by 0.5 when equal) and its row count."""
    agg = baseline.groupBy("dt").agg(
        F.min(F.col(value).cast("double")).alias("lo0"),
        F.max(F.col(value).cast("double")).alias("hi0"),
        F.count(F.lit(1)).alias("baseline_rows"),
    )
    same = F.col("lo0") == F.col("hi0")
    return agg.select(
        "dt",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
        "baseline_rows",
    )


def _binned(sample: DataFrame, bounds: DataFrame, bins: int, value: str) -> DataFrame:
    x = F.col(value).cast("double")
    # bounds holds one row per date, so broadcasting it is bounded by the calendar.
    joined = sample.select("dt", x.alias("x")).join(F.broadcast(bounds.select("dt", "lo", "hi")), "dt")
    in_range = (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))
    raw_bin = F.floor(F.lit(float(bins)) * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return joined.select("dt", F.when(in_range, F.least(raw_bin, F.lit(bins - 1)).cast("int")).alias("bin"))


def histogram(baseline: DataFrame, actual: DataFrame, cfg: MonitorConfig = MonitorConfig(), value: str = "cdi") -> DataFrame:
    """Per dt and bin 0..bins-1 (empty bins included): edges, counts, shares and actual_dropped."""
    bins = cfg.psi_bins
    bounds = baseline_bounds(baseline, value)
    e = _binned(baseline, bounds, bins, value).groupBy("dt", "bin").agg(F.count(F.lit(1)).alias("expected_count"))
    a_all = _binned(actual, bounds, bins, value)
    a = a_all.where(F.col("bin").isNotNull()).groupBy("dt", "bin").agg(F.count(F.lit(1)).alias("actual_count"))
    dropped = a_all.groupBy("dt").agg(
        F.sum(F.when(F.col("bin").isNull(), 1).otherwise(0)).cast("bigint").alias("actual_dropped"),
        F.sum(F.when(F.col("bin").isNotNull(), 1).otherwise(0)).cast("bigint").alias("actual_in_range"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = bounds.select("dt", "lo", "hi", "baseline_rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = (
        grid.join(e, ["dt", "bin"], "left")
        .join(a, ["dt", "bin"], "left")
        .join(dropped, "dt", "left")
        .select(
            "dt",
            "bin",
            (F.col("lo") + F.col("bin") * width).alias("lo_edge"),
            (F.col("lo") + (F.col("bin") + 1) * width).alias("hi_edge"),
            F.coalesce("expected_count", F.lit(0)).cast("bigint").alias("expected_count"),
            F.coalesce("actual_count", F.lit(0)).cast("bigint").alias("actual_count"),
            "baseline_rows",
            F.coalesce("actual_in_range", F.lit(0)).cast("bigint").alias("actual_in_range"),
            F.coalesce("actual_dropped", F.lit(0)).cast("bigint").alias("actual_dropped"),
        )
    )
    return out.withColumn(
        "expected_share", F.col("expected_count") / F.greatest(F.col("baseline_rows"), F.lit(1))
    ).withColumn("actual_share", F.col("actual_count") / F.greatest(F.col("actual_in_range"), F.lit(1)))


def psi(hist: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """One row per dt: psi, baseline_rows, actual_in_range, actual_dropped."""
    eps = F.lit(cfg.psi_epsilon)
    a, e = F.col("actual_share"), F.col("expected_share")
    term = (a - e) * F.ln((a + eps) / (e + eps))
    return hist.groupBy("dt").agg(
        F.sum(term).alias("psi"),
        F.first("baseline_rows").cast("bigint").alias("baseline_rows"),
        F.first("actual_in_range").alias("actual_in_range"),
        F.first("actual_dropped").alias("actual_dropped"),
    )
