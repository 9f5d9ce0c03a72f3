"""Reports on the raw drops themselves: curation counts, timestamp quality, repeats and unknown ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import RAW_COLUMNS, RAW_TABLES, TIMESTAMP_COLUMN, Calendar
from digiscore.functions.columns import is_blank
from digiscore.operators.curation import timestamp_profile
from digiscore.plans.jobs import DailyJob
from digiscore.plans.sql_parts import BLANK_SQL, RUN_DATE, timestamp_sql
from digiscore.sources.raw import RawDrops


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def curate_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Curate the drop of the run date into curated/<table>/dt=D; seven report rows."""
    return DailyJob(spark, sf_dir).curate_day(cal.run_date)


def _curate_count_sql(table: str, day: str) -> str:
    ts = TIMESTAMP_COLUMN.get(table)
    bad = f"count(*) FILTER (WHERE ({timestamp_sql(ts)}) IS NULL)::BIGINT" if ts else "NULL::BIGINT"
    return f"SELECT '{table}' AS table_name, count(*)::BIGINT AS rows, {bad} AS bad_ts FROM {table} WHERE ingest_date = '{day}'"


CURATE_DAY_SQL = "\nUNION ALL\n".join(_curate_count_sql(t, RUN_DATE) for t in RAW_TABLES)


def parse_event_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per table and drop: invalid timestamps, late rows, largest lag and the valid range."""
    raw = RawDrops(spark, sf_dir)
    return _union([timestamp_profile(t, raw.table(t)) for t in TIMESTAMP_COLUMN])


def _profile_sql(table: str) -> str:
    ts = TIMESTAMP_COLUMN[table]
    return f"""SELECT '{table}' AS table_name, ingest_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE t IS NULL)::BIGINT AS bad_ts,
       count(*) FILTER (WHERE CAST(t AS DATE) < CAST(ingest_date AS DATE))::BIGINT AS late_rows,
       max(date_diff('day', CAST(t AS DATE), CAST(ingest_date AS DATE)))::INTEGER AS max_lag_days,
       min(t) AS min_ts, max(t) AS max_ts
FROM (SELECT ingest_date, {timestamp_sql(ts)} AS t FROM {table}) GROUP BY ingest_date"""


PARSE_EVENT_TIMESTAMPS_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in TIMESTAMP_COLUMN)


def raw_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw table: rows, repeated rows, blank ids and ids matching no delivered customer."""
    raw = RawDrops(spark, sf_dir)
    known = raw.table("customers").where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known = known.withColumn("known", F.lit(True))
    parts = []
    for table in RAW_TABLES:
        cols = [*RAW_COLUMNS[table], "ingest_date"]
        # Distinct rows with their multiplicity; a repeated row is reduced map-side first.
        distinct_rows = raw.table(table).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        per_id = distinct_rows.groupBy("customer_id").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats")
        )
        if table == "customers":
            per_id = per_id.withColumn("known", F.lit(True))
        else:
            per_id = per_id.join(known, "customer_id", "left")
        blank = is_blank("customer_id")
        parts.append(
            per_id.agg(
                F.sum("n").cast("bigint").alias("rows"),
                F.sum("repeats").cast("bigint").alias("repeated_rows"),
                F.coalesce(F.sum(F.when(blank, F.col("n")).otherwise(0)), F.lit(0)).cast("bigint").alias("blank_ids"),
                F.coalesce(
                    F.sum(F.when(~blank & F.col("known").isNull(), F.col("n")).otherwise(0)), F.lit(0)
                ).cast("bigint").alias("unknown_ids"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return _union(parts)


def _quality_sql(table: str) -> str:
    unknown = (
        "0::BIGINT"
        if table == "customers"
        else f"count(*) FILTER (WHERE NOT {BLANK_SQL} AND customer_id NOT IN "
        "(SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))::BIGINT"
    )
    return f"""SELECT '{table}' AS table_name, count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE {BLANK_SQL})::BIGINT AS blank_ids, {unknown} AS unknown_ids
FROM {table}"""


RAW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql(t) for t in RAW_TABLES)
