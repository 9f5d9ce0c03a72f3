"""Late drops: bring the published history up to date after a daily drop arrives late.

Features of a date read the activity of the last 90 drops and every customer and
statement drop before it, scores read that date's features, and segments also
read the segments of the day before. So a late drop changes a known set of
partitions. Only those are written anew, in date order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digiscore.config import ACTIVITY_TABLES, ACTIVITY_WINDOW_DROPS, MonitorConfig, shift_date
from digiscore.functions.scoring import with_score
from digiscore.operators.segments import band_label
from digiscore.plans.history import publish_segments
from digiscore.plans.jobs import DailyJob
from digiscore.sources.tables import DatedTable

#: Raw tables of which every earlier drop counts for a date's features.
LASTING_TABLES = ("customers", "statements")


def dependent_dates(tables: Iterable[str], day: str, published: Iterable[str]) -> list[str]:
    """The published dates whose features read the drop of ``day`` from any of the raw ``tables``."""
    tables, later = set(tables), sorted(d for d in published if d >= day)
    if tables & set(LASTING_TABLES):
        return later
    last = shift_date(day, ACTIVITY_WINDOW_DROPS - 1)
    return [d for d in later if d <= last] if tables & set(ACTIVITY_TABLES) else []


def tables_with_rows(job: DailyJob, day: str) -> set[str]:
    """The raw tables whose curated drop of ``day`` has rows."""
    found = {t: job.warehouse.curated(t).read_day(day) for t in (*LASTING_TABLES, *ACTIVITY_TABLES)}
    return {t for t, rows in found.items() if rows is not None and not rows.isEmpty()}


def publish_band_segments(job: DailyJob, target: DatedTable, days: list[str], monitor: MonitorConfig = MonitorConfig(), resume: bool = True) -> DataFrame:
    """Publish score-band segments of ``days`` in date order, each held by hysteresis against the day before."""

    def labels_of(day: str) -> DataFrame:
        scores = job.warehouse.cdi_daily.read_day(day)
        return scores.select("customer_id", "cdi", band_label("cdi", monitor.band_width).alias("label"))

    return publish_segments(target, days, labels_of, monitor.hysteresis_delta, fresh_start=False, resume=resume)


def take_in_drop(job: DailyJob, day: str, segments: DatedTable) -> list[str]:
    """Curate the drop of ``day`` and renew every published partition that depends on it.

    ``segments`` holds the published band segments of the dates to keep up to
    date. Returns the dates renewed. The history is then the same as if the drop
    had come in time, so a second call changes nothing, and a call that was
    stopped can be repeated.
    """
    changed = tables_with_rows(job, day)
    job.curate([day])
    changed |= tables_with_rows(job, day)
    published = segments.dates()
    renewed = dependent_dates(changed, day, published)
    if not renewed:
        return []
    features, scores = job.warehouse.features, job.warehouse.cdi_daily
    job.build_feature_history(renewed, job.curated(), only_missing=False)
    rows = with_score(features.read(renewed), job.settings.weights)
    scores.write_many(rows.select("customer_id", "asof_date", "cdi", "dt"), renewed)
    # Segments are carried on from day to day, also beyond the last date whose features changed.
    renewed = [d for d in published if d >= renewed[0]]
    publish_band_segments(job, segments, renewed, job.settings.monitor, resume=False)
    return renewed


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per date of ``after``: its customers, and how many are new, scored anew or in another segment.

    Both hold published segments: customer_id, dt, cdi and segment.
    """
    old = before.select("dt", "customer_id", F.col("cdi").alias("old_cdi"), F.col("segment").alias("old_segment"), F.lit(True).alias("was_there"))
    known, pairs = F.col("was_there").isNotNull(), after.join(old, ["dt", "customer_id"], "left")
    return pairs.groupBy("dt").agg(
        F.count("*").alias("customers"),
        F.count_if(~known).alias("new_customers"),
        F.count_if(known & ~F.col("cdi").eqNullSafe(F.col("old_cdi"))).alias("score_changes"),
        F.count_if(known & ~F.col("segment").eqNullSafe(F.col("old_segment"))).alias("segment_changes"),
    )
