"""Daily monitoring metrics as rows of a long table (dt, metric, segment, value).

CDI_Mean and CDI_StdDev (population form) of the day's scores, one
Segment_Size per segment present, PSI_CDI against the day before, the
Segment_Churn of customers present on both days and RunCompleted = 1. Drift
and churn rows are absent (not zero) when the day before has no rows, churn
also when no customer is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digiscore.config import MonitorConfig
from digiscore.operators import drift
from digiscore.operators.segments import segment_churn, shared_pairs


def _rows(df: DataFrame, metric: str, value: str, segment: str | None = None) -> DataFrame:
    seg = F.col(segment).cast("int") if segment else F.lit(None).cast("int")
    return df.select("dt", F.lit(metric).alias("metric"), seg.alias("segment"), F.col(value).cast("double").alias("value"))


def daily_metric_rows(today: DataFrame, yesterday: DataFrame, cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Metric rows per dt.

    today: dt, customer_id, cdi, segment. yesterday: the same columns for the
    day before each dt, with dt already set to the date it is compared with.
    """
    stats = today.groupBy("dt").agg(F.avg("cdi").alias("mean"), F.stddev_pop("cdi").alias("std"))
    sizes = today.groupBy("dt", "segment").agg(F.count(F.lit(1)).alias("n"))
    psi = drift.psi(drift.histogram(yesterday, today, cfg), cfg)
    churn = segment_churn(shared_pairs(today, yesterday, ["dt"]), ["dt"])
    done = stats.select("dt", F.lit(1.0).alias("one"))
    return (
        _rows(stats, "CDI_Mean", "mean")
        .unionByName(_rows(stats, "CDI_StdDev", "std"))
        .unionByName(_rows(sizes, "Segment_Size", "n", "segment"))
        .unionByName(_rows(psi, "PSI_CDI", "psi"))
        .unionByName(_rows(churn, "Segment_Churn", "churn"))
        .unionByName(_rows(done, "RunCompleted", "one"))
    )


def as_next_day(segments: DataFrame) -> DataFrame:
    """Rows of each dt relabelled with the following date (yesterday for that date)."""
    return segments.withColumn("dt", F.date_format(F.date_add(F.to_date("dt"), 1), "yyyy-MM-dd"))
