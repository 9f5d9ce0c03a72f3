"""What webinars change: logins before and after attending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import LOGIN_EVENT, WEBINAR_EVENT, Calendar, shift_date
from digiscore.functions.columns import is_blank, parse_utc_timestamp, utc_date
from digiscore.operators.event_windows import count_around
from digiscore.plans.sql_parts import BLANK_SQL, CAL, timestamp_sql
from digiscore.sources.raw import RawDrops

#: Days compared on each side of a webinar.
EFFECT_DAYS = 30


def first_attendances(marketing: DataFrame) -> DataFrame:
    """(customer_id, campaign_id, t): each customer's earliest attendance of each webinar."""
    attended = marketing.where((F.col("event") == WEBINAR_EVENT) & F.col("campaign_id").isNotNull() & ~is_blank("customer_id"))
    return attended.groupBy("customer_id", "campaign_id").agg(F.min(parse_utc_timestamp("ts")).alias("t")).where("t is not null")


def webinar_effect(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Logins of each webinar's customers in the 30 days before and after they attended.

    Only webinars whose windows lie within the delivered drops count.
    """
    raw = RawDrops(spark, sf_dir)
    inside = utc_date("t").between(shift_date(cal.span_start, EFFECT_DAYS), shift_date(cal.run_date, -EFFECT_DAYS))
    logins = raw.table("channel_events").where(F.col("event") == LOGIN_EVENT).select("customer_id", parse_utc_timestamp("ts").alias("t"))
    counts = count_around(first_attendances(raw.table("marketing")).where(inside), logins.where("t is not null"), EFFECT_DAYS)
    return (
        counts.groupBy("campaign_id")
        .agg(F.count("*").alias("attendees"), F.sum("before").alias("logins_before"), F.sum("after").alias("logins_after"))
        .withColumn("mean_change", (F.col("logins_after") - F.col("logins_before")) / F.col("attendees"))
    )


WEBINAR_EFFECT_SQL = f"""
WITH attended AS (
  SELECT customer_id, campaign_id, min({timestamp_sql('ts')}) AS t FROM marketing
  WHERE event = 'webinar_attended' AND campaign_id IS NOT NULL AND NOT {BLANK_SQL} GROUP BY ALL),
kept AS (SELECT * FROM attended WHERE CAST(t AS DATE) BETWEEN DATE '{shift_date(CAL.span_start, EFFECT_DAYS)}' AND DATE '{shift_date(CAL.run_date, -EFFECT_DAYS)}'),
logins AS (SELECT customer_id, {timestamp_sql('ts')} AS e FROM channel_events WHERE event = 'login'),
counts AS (
  SELECT k.customer_id, k.campaign_id,
         count(*) FILTER (WHERE e >= t - INTERVAL {EFFECT_DAYS} DAY AND e < t) AS b,
         count(*) FILTER (WHERE e > t AND e <= t + INTERVAL {EFFECT_DAYS} DAY) AS a
  FROM kept k LEFT JOIN logins USING (customer_id) GROUP BY ALL)
SELECT campaign_id, count(*)::BIGINT AS attendees, sum(b)::BIGINT AS logins_before, sum(a)::BIGINT AS logins_after,
       (sum(a) - sum(b)) / count(*) AS mean_change
FROM counts GROUP BY campaign_id
"""
