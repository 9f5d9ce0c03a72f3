"""Declared schemas of the tables the jobs publish."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from digiscore.config import RAW_COLUMNS, TIMESTAMP_COLUMN


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FEATURES = _s(
    ("customer_id", StringType()),
    ("has_robo_advice", StringType()),
    ("robo_advice_flag", DoubleType()),
    ("trades_total_90d", LongType()),
    ("trades_digital_90d", LongType()),
    ("avg_notional_90d", DoubleType()),
    ("pct_trades_digital_90d", DoubleType()),
    ("app_logins_30d", LongType()),
    ("webinars_90d", LongType()),
    ("e_statement_flag", DoubleType()),
    ("tickets_resolved_digital_90d", LongType()),
    ("tickets_total_90d", LongType()),
    ("pct_tickets_resolved_digital_90d", DoubleType()),
    ("asof_date", StringType()),
)

CDI_DAILY = _s(("customer_id", StringType()), ("asof_date", StringType()), ("cdi", IntegerType()))

CDI_SEGMENTS_DAILY = _s(("customer_id", StringType()), ("cdi", IntegerType()), ("segment", IntegerType()))

METRICS = _s(("metric", StringType()), ("segment", IntegerType()), ("value", DoubleType()))


def curated(table: str) -> StructType:
    """A curated drop: raw text columns, with the event time parsed to a timestamp."""
    ts = TIMESTAMP_COLUMN.get(table)
    return _s(*[(c, TimestampType() if c == ts else StringType()) for c in RAW_COLUMNS[table]], ("ingest_date", StringType()))
