"""Date-ordered publication of segments, and the metrics and drift built on them.

Segments of a date depend on the published segments of the day before, so
``publish_segments`` writes the dates one after the other; each date is a
Spark job over that day's customers only, and a date whose partition is
complete is not redone, so a stopped backfill resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digiscore.config import MonitorConfig, shift_date
from digiscore.operators.monitoring import as_next_day, daily_metric_rows
from digiscore.operators.segments import apply_hysteresis
from digiscore.sources.tables import DatedTable


def publish_segments(
    target: DatedTable,
    days: Sequence[str],
    labels_of: Callable[[str], DataFrame],
    delta: float,
    fresh_start: bool = True,
    resume: bool = True,
) -> DataFrame:
    """Publish segments for ``days`` in date order into ``target``.

    labels_of(day) gives customer_id, cdi, label. The first day starts from
    its labels when ``fresh_start``; otherwise it reads the partition of the
    day before when one exists. Days after a day that is published anew are
    published anew too, since they carry its segments on.
    """
    days = sorted(set(days))
    for i, day in enumerate(days):
        if resume and target.is_complete(day):
            continue
        resume = False
        if i == 0 and fresh_start:
            yesterday = None
        else:
            yesterday = target.read_day(shift_date(day, -1))
        published = apply_hysteresis(labels_of(day), yesterday, delta)
        target.write(published, day)
    return target.read(days)


def metrics_for(segments: DataFrame, days: Sequence[str], cfg: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Metric rows (dt, metric, segment, value) of ``days`` from published segments with a dt column.

    ``segments`` should also hold the day before the first date when drift
    against it is wanted.
    """
    days = sorted(set(days))
    today = segments.where(F.col("dt").isin(days))
    yesterday = as_next_day(segments.where(F.col("dt").isin([shift_date(d, -1) for d in days])))
    return daily_metric_rows(today, yesterday, cfg)


def write_metrics(target: DatedTable, rows: DataFrame, days: Sequence[str]) -> DataFrame:
    """Replace the metric rows of ``days`` (a rerun never adds rows)."""
    target.write_many(rows, list(days))
    return target.read(list(days))


def published_pair(segments: DatedTable, day: str) -> DataFrame:
    """The published segments of ``day`` and the day before with their dt, whether stored as CSV or Parquet.

    A day that was not published has no rows.
    """
    parts = [(d, segments.read_either(d)) for d in (shift_date(day, -1), day)]
    found = [rows.withColumn("dt", F.lit(d)) for d, rows in parts if rows is not None]
    return reduce(DataFrame.unionByName, found) if found else segments.read([])
