"""Restated scores: a past date's activity chosen by when it happened, once late rows have arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import ACTIVITY_TABLES, TIMESTAMP_COLUMN, Calendar, shift_date
from digiscore.functions.columns import parse_utc_timestamp, utc_date
from digiscore.functions.scoring import with_score
from digiscore.operators.features import activity_window, build_features
from digiscore.plans.sql_parts import CAL, scores_ctes, timestamp_sql
from digiscore.sources.raw import RawDrops


def event_date(table: str) -> Column:
    """UTC date (yyyy-MM-dd) on which a row's event happened; the drop date where its timestamp is invalid."""
    happened = F.date_format(utc_date(parse_utc_timestamp(TIMESTAMP_COLUMN[table])), "yyyy-MM-dd")
    return F.coalesce(happened, F.col("ingest_date"))


class ByEventDate:
    """Raw drops whose activity is sliced by event date instead of drop date.

    A slice holds every activity row delivered up to ``delivered`` whose event
    lies within it. Customers and statements are sliced by drop, as delivered.
    """

    def __init__(self, raw: RawDrops, delivered: str):
        self.raw, self.spark, self.delivered = raw, raw.spark, delivered

    def slice(self, name: str, first: str | None, last: str) -> DataFrame:
        if name not in ACTIVITY_TABLES:
            return self.raw.slice(name, first, last)
        rows = self.raw.slice(name, None, self.delivered)
        day = event_date(name)
        return rows.where((day <= last) & (day >= first) if first else day <= last)


def restated_scores(raw: RawDrops, report_date: str, delivered: str) -> DataFrame:
    """(customer_id, cdi, cdi_restated, late_rows) of every customer scored on ``report_date``.

    ``cdi`` is the score as first published, ``cdi_restated`` the same formula
    over the activity of the same days by event date, with all rows delivered up
    to ``delivered``. ``late_rows`` counts the customer's chosen rows that were
    delivered after the report date.
    """
    by_event = ByEventDate(raw, delivered)
    first, last = activity_window(report_date)
    late = [by_event.slice(t, first, last).where(F.col("ingest_date") > report_date).select("customer_id") for t in ACTIVITY_TABLES]
    late_rows = reduce(DataFrame.union, late).groupBy("customer_id").agg(F.count("*").alias("late_rows"))
    published = with_score(build_features(raw, report_date)).select("customer_id", "cdi")
    restated = with_score(build_features(by_event, report_date)).select("customer_id", F.col("cdi").alias("cdi_restated"))
    return published.join(restated, "customer_id").join(late_rows, "customer_id", "left").select(
        "customer_id", "cdi", "cdi_restated", F.coalesce("late_rows", F.lit(0)).alias("late_rows")
    )


def month_end(day: str) -> str:
    """The last day of the month before the one of ``day``."""
    return shift_date(f"{day[:7]}-01", -1)


def score_restatement(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """The scores of the last month's end as published, and restated with what was delivered until the run date."""
    return restated_scores(RawDrops(spark, sf_dir), month_end(cal.run_date), cal.run_date)


def _by_event_sql(table: str) -> str:
    ts = TIMESTAMP_COLUMN[table]
    return f"""(SELECT * REPLACE (coalesce(strftime({timestamp_sql(ts)}, '%Y-%m-%d'), ingest_date) AS ingest_date), ingest_date AS delivered
      FROM {table} WHERE ingest_date <= '{CAL.run_date}')"""


_REPORT = month_end(CAL.run_date)


def _restated_ctes() -> str:
    text = scores_ctes(_REPORT)
    for t in ACTIVITY_TABLES:
        text = text.replace(f"JOIN {t} t ON", f"JOIN {t}_by_event t ON")
    return text


SCORE_RESTATEMENT_SQL = f"""
WITH published AS (WITH {scores_ctes(_REPORT)} SELECT customer_id, cdi FROM scores),
{", ".join(f"{t}_by_event AS {_by_event_sql(t)}" for t in ACTIVITY_TABLES)},
restated AS (WITH {_restated_ctes()} SELECT customer_id, cdi AS cdi_restated FROM scores),
late AS (SELECT customer_id, count(*)::BIGINT AS late_rows FROM (
  {" UNION ALL ".join(f"SELECT customer_id FROM {t}_by_event WHERE delivered > '{_REPORT}' AND ingest_date BETWEEN '{shift_date(_REPORT, -89)}' AND '{_REPORT}'" for t in ACTIVITY_TABLES)})
  GROUP BY customer_id)
SELECT customer_id, cdi, cdi_restated, coalesce(late_rows, 0)::BIGINT AS late_rows
FROM published JOIN restated USING (customer_id) LEFT JOIN late USING (customer_id)
"""
