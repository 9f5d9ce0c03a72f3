"""The three alarms evaluated continuously as metric points arrive.

The stream keeps, per UTC day of receipt, the sums and counts the alarms need
(a streaming aggregation whose state is one row per day, checkpointed, so it
survives restarts and takes points in any order). Every micro-batch replaces
the published alarm inputs with the complete state; the alarm board joins
them to the calendar of the monitored span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import MonitorConfig
from digiscore.operators import alarms

POINT_SCHEMA = (
    "namespace string, metric_name string, ts timestamp, value double, unit string, "
    "dimensions array<struct<name:string,value:string>>"
)


def _not_nan(metric: str):
    return F.when((F.col("metric") == metric) & ~F.isnan("value"), F.col("value"))


def run_alarm_inputs(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 10) -> None:
    points = spark.readStream.schema(POINT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    series = alarms.metric_series(alarms.undimensioned(points))
    state = series.groupBy("dt").agg(
        F.sum(_not_nan("RunCompleted")).alias("run_sum"),
        F.sum(_not_nan("PSI_CDI")).alias("psi_sum"),
        F.count(_not_nan("PSI_CDI")).alias("psi_n"),
        F.sum(_not_nan("Segment_Churn")).alias("churn_sum"),
        F.count(_not_nan("Segment_Churn")).alias("churn_n"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each batch publishes the complete state under its own id; readers take the
        # newest committed one, so a failed write never hides the previous state.
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (
        state.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_state(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed complete state of the alarm stream."""
    from digiscore.sources.tables import SUCCESS_MARKER, list_children, path_exists

    done = [
        int(n.split("=", 1)[1])
        for n in list_children(spark, out)
        if n.startswith("batch_id=") and path_exists(spark, f"{out}/{n}/{SUCCESS_MARKER}")
    ]
    if not done:
        return spark.createDataFrame(
            [], "dt string, run_sum double, psi_sum double, psi_n bigint, churn_sum double, churn_n bigint"
        )
    return spark.read.parquet(f"{out}/batch_id={max(done)}")


def alarm_board(spark: SparkSession, out: str, days: list[str], cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    state = latest_state(spark, out)
    inputs = state.select(
        "dt",
        "run_sum",
        F.when(F.col("psi_n") > 0, F.col("psi_sum") / F.col("psi_n")).alias("psi_avg"),
        F.when(F.col("churn_n") > 0, F.col("churn_sum") / F.col("churn_n")).alias("churn_avg"),
        F.lit(None).cast("double").alias("cdi_mean"),
        F.lit(None).cast("double").alias("cdi_stddev"),
    )
    return alarms.alarm_states(inputs, alarms.day_grid(spark, days), cfg).select(
        "dt", "missing_run", "psi_high", "churn_high", "any_alarm"
    )
