"""Curation of raw drops: text kept, event times parsed, bad timestamps kept as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digiscore.config import RAW_COLUMNS, TIMESTAMP_COLUMN
from digiscore.functions.columns import parse_utc_timestamp, utc_date


def curate(table: str, raw: DataFrame) -> DataFrame:
    """The curated form of raw rows of one table (any number of drops)."""
    ts = TIMESTAMP_COLUMN.get(table)
    cols = [parse_utc_timestamp(c).alias(c) if c == ts else F.col(c) for c in RAW_COLUMNS[table]]
    return raw.select(*cols, "ingest_date")


def drop_counts(table: str, curated: DataFrame, by_drop: bool) -> DataFrame:
    """Rows and unparsable timestamps of curated rows, overall or per drop.

    ``bad_ts`` is null for the tables without an event time.
    """
    ts = TIMESTAMP_COLUMN.get(table)
    bad_sum = F.coalesce(F.sum(F.when(F.col(ts).isNull(), 1).otherwise(0)), F.lit(0)) if ts else None
    bad = bad_sum.cast("bigint") if ts else F.lit(None).cast("bigint")
    keys = ["ingest_date"] if by_drop else []
    return (
        curated.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), bad.alias("bad_ts"))
        .select(F.lit(table).alias("table_name"), *keys, "rows", "bad_ts")
    )


def timestamp_profile(table: str, raw: DataFrame) -> DataFrame:
    """Per drop: rows, invalid timestamps, late rows, largest lag in days, first and last valid instant."""
    ts_col = TIMESTAMP_COLUMN[table]
    ts = parse_utc_timestamp(ts_col)
    parsed = raw.select("ingest_date", ts.alias("t"))
    lag = F.datediff(F.to_date("ingest_date"), utc_date("t"))
    return parsed.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("t").isNull(), 1).otherwise(0)).cast("bigint").alias("bad_ts"),
        F.sum(F.when(lag > 0, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.min("t").alias("min_ts"),
        F.max("t").alias("max_ts"),
    ).select(F.lit(table).alias("table_name"), "*")
