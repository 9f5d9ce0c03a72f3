"""Queries over the metric store: series, daily rollups, alarms and the score trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import Calendar, MonitorConfig, shift_date
from digiscore.operators import alarms
from digiscore.plans.sql_parts import CAL, RUN_DATE, dates_cte
from digiscore.sources.raw import RawDrops

METRIC_COLUMNS = ("namespace", "metric_name", "ts", "value", "unit", "dimensions")

# DuckDB's isnan misses NaN payloads other than the canonical one; text form catches all.
NOT_NAN_SQL = "lower(value::VARCHAR) NOT LIKE '%nan%'"


def _points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return RawDrops(spark, sf_dir).table("metric_points", columns=None).select(*METRIC_COLUMNS)


def metric_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every metric point as dt, metric, segment, value, ts."""
    return alarms.metric_series(_points(spark, sf_dir))


SERIES_SQL = """SELECT strftime(CAST(ts AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS dt, metric_name AS metric,
       TRY_CAST((list_filter(coalesce(dimensions, []), lambda d: d.name = 'segment'))[1].value AS INTEGER) AS segment,
       value, ts, dimensions
FROM metric_points"""

METRIC_SERIES_SQL = f"SELECT dt, metric, segment, value, ts FROM ({SERIES_SQL})"


def metric_daily_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, metric and segment: points, and sum and average of the non-NaN values."""
    return alarms.daily_rollup(metric_series(spark, sf_dir))


METRIC_DAILY_ROLLUP_SQL = f"""
SELECT dt, metric, segment, count(*)::BIGINT AS points,
       sum(CASE WHEN {NOT_NAN_SQL} THEN value END) AS value_sum,
       avg(CASE WHEN {NOT_NAN_SQL} THEN value END) AS value_avg
FROM ({SERIES_SQL}) GROUP BY dt, metric, segment
"""


def alarm_days(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Alarm inputs and states for every day of the monitored span."""
    series = alarms.metric_series(alarms.undimensioned(_points(spark, sf_dir)))
    grid = alarms.day_grid(spark, cal.span_dates())
    return alarms.alarm_states(alarms.alarm_inputs(series), grid, cfg)


def missing_run_alarm(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Days whose completed-run count is below one; a day without points alarms."""
    return alarm_days(spark, sf_dir, cal).select("dt", "run_sum", F.col("missing_run").alias("alarm"))


def psi_alarm(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Days whose average PSI_CDI is above the limit; a day without PSI does not alarm."""
    return alarm_days(spark, sf_dir, cal).select("dt", "psi_avg", F.col("psi_high").alias("alarm"))


def churn_alarm(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Days whose average Segment_Churn is above the limit; a day without churn does not alarm."""
    return alarm_days(spark, sf_dir, cal).select("dt", "churn_avg", F.col("churn_high").alias("alarm"))


def alarm_board(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """One row per day of the span with the three alarm states."""
    return alarm_days(spark, sf_dir, cal).select("dt", "missing_run", "psi_high", "churn_high", "any_alarm")


def score_trend_7d(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Daily average of CDI_Mean and CDI_StdDev over the last seven days."""
    days = [shift_date(cal.run_date, -i) for i in range(cfg.trend_days - 1, -1, -1)]
    series = alarms.metric_series(alarms.undimensioned(_points(spark, sf_dir))).where(F.col("dt").isin(days))
    grid = alarms.day_grid(spark, days)
    return alarms.alarm_states(alarms.alarm_inputs(series), grid, cfg).select("dt", "cdi_mean", "cdi_stddev")


_INPUTS_SQL = f"""{dates_cte(CAL.span_start, RUN_DATE)},
s AS (SELECT * FROM ({SERIES_SQL}) WHERE dimensions IS NULL OR len(dimensions) = 0),
i AS (SELECT dt,
        sum(CASE WHEN metric = 'RunCompleted' AND {NOT_NAN_SQL} THEN value END) AS run_sum,
        avg(CASE WHEN metric = 'PSI_CDI' AND {NOT_NAN_SQL} THEN value END) AS psi_avg,
        avg(CASE WHEN metric = 'Segment_Churn' AND {NOT_NAN_SQL} THEN value END) AS churn_avg,
        avg(CASE WHEN metric = 'CDI_Mean' AND {NOT_NAN_SQL} THEN value END) AS cdi_mean,
        avg(CASE WHEN metric = 'CDI_StdDev' AND {NOT_NAN_SQL} THEN value END) AS cdi_stddev
      FROM s GROUP BY dt),
st AS (SELECT dates.dt, coalesce(run_sum, 0.0) AS run_sum, psi_avg, churn_avg, cdi_mean, cdi_stddev,
              coalesce(run_sum, 0.0) < 1 AS missing_run, coalesce(psi_avg > 0.2, false) AS psi_high,
              coalesce(churn_avg > 0.25, false) AS churn_high
       FROM dates LEFT JOIN i USING (dt))"""

MISSING_RUN_ALARM_SQL = f"WITH {_INPUTS_SQL} SELECT dt, run_sum, missing_run AS alarm FROM st"
PSI_ALARM_SQL = f"WITH {_INPUTS_SQL} SELECT dt, psi_avg, psi_high AS alarm FROM st"
CHURN_ALARM_SQL = f"WITH {_INPUTS_SQL} SELECT dt, churn_avg, churn_high AS alarm FROM st"
ALARM_BOARD_SQL = (
    f"WITH {_INPUTS_SQL} SELECT dt, missing_run, psi_high, churn_high, "
    "missing_run OR psi_high OR churn_high AS any_alarm FROM st"
)
SCORE_TREND_7D_SQL = (
    f"WITH {_INPUTS_SQL} SELECT dt, cdi_mean, cdi_stddev FROM st "
    f"WHERE dt BETWEEN '{shift_date(RUN_DATE, -6)}' AND '{RUN_DATE}'"
)
