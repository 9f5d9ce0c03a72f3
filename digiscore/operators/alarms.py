"""Metric points as a long table, daily rollups, and the three alarm rules.

A point belongs to the UTC calendar day it was received (periods of 86,400 s
from midnight UTC), so a late run counts on the day it landed. Alarms read
only points without dimensions; NaN values are left out of sums and averages
but still count as points. Every day of the monitored span gets a row, also
without points: missing completions alarm, missing drift or churn does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digiscore.config import MonitorConfig
from digiscore.functions.columns import utc_date


def metric_series(points: DataFrame) -> DataFrame:
    """One row per point: dt, metric, segment (from the 'segment' dimension), value, ts."""
    seg = F.filter(F.coalesce(F.col("dimensions"), F.array()), lambda d: d["name"] == F.lit("segment"))
    return points.select(
        F.date_format(utc_date("ts"), "yyyy-MM-dd").alias("dt"),
        F.col("metric_name").alias("metric"),
        F.try_element_at(seg, F.lit(1))["value"].try_cast("int").alias("segment"),
        "value",
        "ts",
    )


def _not_nan(c: str = "value") -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def daily_rollup(series: DataFrame) -> DataFrame:
    """Per dt, metric and segment: points (NaN included), sum and average of the non-NaN values."""
    return series.groupBy("dt", "metric", "segment").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(_not_nan()).alias("value_sum"),
        F.avg(_not_nan()).alias("value_avg"),
    )


def undimensioned(points: DataFrame) -> DataFrame:
    return points.where(F.col("dimensions").isNull() | (F.size("dimensions") == 0))


def day_grid(spark, days: Sequence[str]) -> DataFrame:
    """One row per day of the span (a calendar, independent of the data)."""
    return spark.createDataFrame([(d,) for d in days], "dt string")


def alarm_inputs(series: DataFrame) -> DataFrame:
    """Per dt: run_sum, psi_avg and churn_avg from a metric series (dt, metric, value)."""
    v = _not_nan()
    return series.groupBy("dt").agg(
        F.sum(F.when(F.col("metric") == "RunCompleted", v)).alias("run_sum"),
        F.avg(F.when(F.col("metric") == "PSI_CDI", v)).alias("psi_avg"),
        F.avg(F.when(F.col("metric") == "Segment_Churn", v)).alias("churn_avg"),
        F.avg(F.when(F.col("metric") == "CDI_Mean", v)).alias("cdi_mean"),
        F.avg(F.when(F.col("metric") == "CDI_StdDev", v)).alias("cdi_stddev"),
    )


def alarm_states(inputs: DataFrame, grid: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Per day of the grid: run_sum (0.0 when none), psi_avg, churn_avg and the three alarms."""
    j = grid.join(inputs, "dt", "left")
    run_sum = F.coalesce(F.col("run_sum"), F.lit(0.0))
    return j.select(
        "dt",
        run_sum.alias("run_sum"),
        "psi_avg",
        "churn_avg",
        "cdi_mean",
        "cdi_stddev",
        (run_sum < 1.0).alias("missing_run"),
        F.coalesce(F.col("psi_avg") > F.lit(cfg.psi_limit), F.lit(False)).alias("psi_high"),
        F.coalesce(F.col("churn_avg") > F.lit(cfg.churn_limit), F.lit(False)).alias("churn_high"),
    ).withColumn("any_alarm", F.col("missing_run") | F.col("psi_high") | F.col("churn_high"))
