"""Command line: run the daily job for a date, or backfill a range of dates in order.

    python -m digiscore run-day  --raw <raw root> [--warehouse <folder>] [--date yyyy-MM-dd]
    python -m digiscore backfill --raw <raw root> [--warehouse <folder>] --start <date> --end <date>
    python -m digiscore curate   --raw <raw root> [--warehouse <folder>] --start <date> --end <date>

run-day and backfill also take --partitions, the number of feature dates a model is
trained on, and --delta, the score change from which a customer may change segment.

The date defaults to today. The warehouse defaults to a folder of the session's
spark.checkpoint.dir, which must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import replace

from pyspark.sql import SparkSession

from digiscore.config import Settings, date_range
from digiscore.plans.jobs import DailyJob
from digiscore.plans.run_reports import DAILY_SETTINGS, backfill
from digiscore.sources.catalog import register_score_table, register_segment_table


def chosen_settings(partitions: int | None, delta: float | None) -> Settings:
    """The daily job's settings with another training window or hysteresis delta, where one is given."""
    model, monitor = DAILY_SETTINGS.model, DAILY_SETTINGS.monitor
    if partitions is not None:
        model = replace(model, training_partitions=partitions)
    if delta is not None:
        monitor = replace(monitor, hysteresis_delta=delta)
    return replace(DAILY_SETTINGS, model=model, monitor=monitor)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="digiscore")
    parser.add_argument("command", choices=["run-day", "backfill", "curate"])
    parser.add_argument("--raw", required=True, help="root of the raw drops")
    parser.add_argument("--warehouse", help="root of the written tables")
    parser.add_argument("--date", help="run date (default: today)")
    parser.add_argument("--start", help="first date of a range")
    parser.add_argument("--end", help="last date of a range")
    parser.add_argument("--partitions", type=int, help="feature dates in the training window")
    parser.add_argument("--delta", type=float, help="hysteresis delta of the segments")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"digiscore-{args.command}").getOrCreate()
    job = DailyJob(spark, args.raw, args.warehouse, chosen_settings(args.partitions, args.delta))
    if args.command == "run-day":
        day = args.date or dt.date.today().isoformat()
        job.run_day(day).show(truncate=False)
    else:
        if not (args.start and args.end):
            parser.error("--start and --end are required")
        days = date_range(args.start, args.end)
        if args.command == "curate":
            job.curate(days).orderBy("table_name", "ingest_date").show(len(days) * 7, truncate=False)
        else:
            backfill(job, days).orderBy("dt", "metric", "segment").show(len(days) * 12, truncate=False)
    register_score_table(spark, job.warehouse)
    register_segment_table(spark, job.warehouse)


if __name__ == "__main__":
    main()
