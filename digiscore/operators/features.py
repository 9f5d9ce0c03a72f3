"""Per-customer features of a run date, from the last 90 drops of activity.

Single date: each activity table is filtered to its 90-drop slice, aggregated
per customer (partial aggregation before the shuffle absorbs hot accounts) and
left-joined to the customer snapshot; all joins share the ``customer_id`` key,
so the aggregates' hash partitioning is reused.

Many dates (history, training): activity is first reduced to one row per
customer and drop. Each such row marks the days on which it enters and leaves
the 90-drop window, and running sums over these days give the features of every
run date. Every table is read once whatever the number of run dates, and no
customer sends more than a few rows per drop through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digiscore.config import (
    ACTIVITY_WINDOW_DROPS,
    date_range,
    DIGITAL_RESOLUTION_CHANNELS,
    DIGITAL_TRADE_CHANNELS,
    ELECTRONIC_DELIVERY,
    FEATURE_COLUMNS,
    LOGIN_EVENT,
    WEBINAR_EVENT,
    shift_date,
)
from digiscore.functions.columns import day_number, flag_in, parse_number, safe_ratio, zero_fill
from digiscore.operators.snapshot import TIE_BREAK, customer_snapshot, valid_customer_rows
from digiscore.session import task_count
from digiscore.sources.raw import RawDrops

#: Customer records whose history one task computes, on average.
CUSTOMERS_PER_TASK = 20_000


def activity_window(run_date: str, drops: int = ACTIVITY_WINDOW_DROPS) -> tuple[str, str]:
    """First and last drop of the activity slice of a run date."""
    return shift_date(run_date, -(drops - 1)), run_date


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull())


def trade_features(trades: DataFrame) -> DataFrame:
    """Per customer id: trade count, digital count and share, mean numeric notional."""
    notional = parse_number("notional")
    return (
        _known(trades)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("trades_total_90d"),
            F.sum(flag_in("channel", DIGITAL_TRADE_CHANNELS)).cast("bigint").alias("trades_digital_90d"),
            F.avg(notional).alias("avg_notional_90d"),
        )
        .withColumn("pct_trades_digital_90d", safe_ratio("trades_digital_90d", "trades_total_90d"))
    )


def login_counts(channel_events: DataFrame) -> DataFrame:
    """Per customer id: number of login events on any channel."""
    return (
        _known(channel_events)
        .where(F.col("event") == F.lit(LOGIN_EVENT))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("app_logins_30d"))
    )


def webinar_counts(marketing: DataFrame) -> DataFrame:
    """Per customer id: number of webinar attendances."""
    return (
        _known(marketing)
        .where(F.col("event") == F.lit(WEBINAR_EVENT))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("webinars_90d"))
    )


def e_statement_flags(statements: DataFrame) -> DataFrame:
    """Per customer id: 1.0 when any delivered preference is electronic, else 0.0."""
    electronic = F.when(F.col("delivery_mode") == F.lit(ELECTRONIC_DELIVERY), F.lit(1.0)).otherwise(F.lit(0.0))
    return _known(statements).groupBy("customer_id").agg(F.max(electronic).alias("e_statement_flag"))


def ticket_features(tickets: DataFrame) -> DataFrame:
    """Per customer id: tickets, tickets resolved on a digital channel, and their share."""
    return (
        _known(tickets)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("tickets_total_90d"),
            F.sum(flag_in("resolved_via", DIGITAL_RESOLUTION_CHANNELS)).cast("bigint").alias("tickets_resolved_digital_90d"),
        )
        .withColumn(
            "pct_tickets_resolved_digital_90d",
            safe_ratio("tickets_resolved_digital_90d", "tickets_total_90d"),
        )
        .select("customer_id", "tickets_total_90d", "tickets_resolved_digital_90d", "pct_tickets_resolved_digital_90d")
    )


def robo_advice_flag(has_robo_advice: str | Column = "has_robo_advice") -> Column:
    """The robo-advice text as a number, unclamped; 0.0 when it is not a number."""
    return zero_fill(parse_number(has_robo_advice))


def robo_advice_flags(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("customer_id", "has_robo_advice", robo_advice_flag().alias("robo_advice_flag"))


def _finish(df: DataFrame) -> DataFrame:
    """Fill the score inputs of customers without rows; counts of absent tables stay null."""
    return df.select(
        "customer_id",
        "has_robo_advice",
        "robo_advice_flag",
        "trades_total_90d",
        "trades_digital_90d",
        "avg_notional_90d",
        F.coalesce("pct_trades_digital_90d", F.lit(0.0)).alias("pct_trades_digital_90d"),
        F.coalesce("app_logins_30d", F.lit(0)).cast("bigint").alias("app_logins_30d"),
        F.coalesce("webinars_90d", F.lit(0)).cast("bigint").alias("webinars_90d"),
        F.coalesce("e_statement_flag", F.lit(0.0)).alias("e_statement_flag"),
        "tickets_resolved_digital_90d",
        "tickets_total_90d",
        F.coalesce("pct_tickets_resolved_digital_90d", F.lit(0.0)).alias("pct_tickets_resolved_digital_90d"),
        *[c for c in df.columns if c in ("asof_date", "dt")],
    )


def build_features(raw: RawDrops, run_date: str) -> DataFrame:
    """The feature table of one run date (one row per snapshot customer)."""
    first, last = activity_window(run_date)
    snap = customer_snapshot(raw.slice("customers", None, run_date), run_date)
    joined = (
        robo_advice_flags(snap)
        .join(trade_features(raw.slice("trades", first, last)), "customer_id", "left")
        .join(login_counts(raw.slice("channel_events", first, last)), "customer_id", "left")
        .join(webinar_counts(raw.slice("marketing", first, last)), "customer_id", "left")
        .join(e_statement_flags(raw.slice("statements", None, run_date)), "customer_id", "left")
        .join(ticket_features(raw.slice("tickets", first, last)), "customer_id", "left")
        .withColumn("asof_date", F.lit(run_date))
    )
    return _finish(joined).select(*FEATURE_COLUMNS)


# Additive daily activity measures, summed over the 90-drop window of a run date.
# Notionals are split into a finite sum and counts of NaN and infinite values, so
# that a NaN or an infinity outside the window does not leak into it.
_DAILY_MEASURES = (
    "t_total",
    "t_digital",
    "n_sum",
    "n_count",
    "n_nan",
    "n_pos_inf",
    "n_neg_inf",
    "logins",
    "webinars",
    "k_total",
    "k_digital",
)
_DAILY_COUNTS = tuple(m for m in _DAILY_MEASURES if m != "n_sum")


def _daily_rows(df: DataFrame, **measures: Column) -> DataFrame:
    cols = [F.col("customer_id"), F.col("ingest_date")]
    for m in _DAILY_MEASURES:
        cols.append((measures[m] if m in measures else F.lit(None)).cast("double" if m == "n_sum" else "bigint").alias(m))
    cols.append((measures.get("electronic", F.lit(None))).cast("double").alias("electronic"))
    return _known(df).select(*cols)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def daily_activity(raw: RawDrops, first: str, last: str) -> DataFrame:
    """One row per (customer_id, drop) with the drop's additive activity measures.

    Statements rows (every drop up to ``last``) carry the daily electronic flag.
    """
    notional = parse_number("notional")
    finite = notional.isNotNull() & ~F.isnan(notional) & (F.abs(notional) != F.lit(float("inf")))
    trades = _daily_rows(
        raw.slice("trades", first, last),
        t_total=F.lit(1),
        t_digital=flag_in("channel", DIGITAL_TRADE_CHANNELS),
        n_sum=F.when(finite, notional),
        n_count=_flag(notional.isNotNull()),
        n_nan=_flag(F.isnan(notional)),
        n_pos_inf=_flag(notional == F.lit(float("inf"))),
        n_neg_inf=_flag(notional == F.lit(float("-inf"))),
    )
    logins = _daily_rows(
        raw.slice("channel_events", first, last).where(F.col("event") == F.lit(LOGIN_EVENT)),
        logins=F.lit(1),
    )
    webinars = _daily_rows(
        raw.slice("marketing", first, last).where(F.col("event") == F.lit(WEBINAR_EVENT)),
        webinars=F.lit(1),
    )
    tickets = _daily_rows(
        raw.slice("tickets", first, last),
        k_total=F.lit(1),
        k_digital=flag_in("resolved_via", DIGITAL_RESOLUTION_CHANNELS),
    )
    statements = _daily_rows(
        raw.slice("statements", None, last),
        electronic=F.when(F.col("delivery_mode") == F.lit(ELECTRONIC_DELIVERY), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    rows = trades.unionByName(logins).unionByName(webinars).unionByName(tickets).unionByName(statements)
    return rows.groupBy("customer_id", "ingest_date").agg(
        *[F.sum(m).alias(m) for m in _DAILY_MEASURES], F.max("electronic").alias("electronic")
    )


def build_feature_history(raw: RawDrops, run_dates: Sequence[str], drops: int = ACTIVITY_WINDOW_DROPS) -> DataFrame:
    """Feature tables of many run dates: one row per (customer_id, dt), ``asof_date`` = ``dt``.

    Features change only on a few days per customer, so they are computed at
    those change points and then spread over the days between them:

    * a drop's activity counts from its own day (or the first run date) until
      ``drops`` days later: it adds its counts on the first of those days and
      subtracts them on the day after the last one;
    * amounts are never subtracted, since a large one would leave its rounding
      error behind. Days are cut into blocks of ``drops`` days from the first run
      date on: a window holds what entered it in the current block so far, plus
      what leaves it later in the same block;
    * a customer record takes effect on its drop (or the first run date) and
      holds until the next record; statements only ever switch the electronic
      flag on;
    * the change points of a customer are aggregated per day, a running sum
      per customer (updated row by row, never re-aggregated) gives the values
      from each change point on, and each point is expanded to the run dates
      up to the next one, from the customer's first record on.

    The work is proportional to the daily rows plus the output rows; no
    customer sends more than a few rows per drop through the shuffle, however
    much activity it has.
    """
    dates = sorted(set(run_dates))
    if not dates:
        raise ValueError("no run dates")
    d0, d1 = (date.fromisoformat(d).toordinal() - date(1970, 1, 1).toordinal() for d in (dates[0], dates[-1]))
    last_block_end = d0 + ((d1 - d0) // drops + 1) * drops - 1
    first = activity_window(dates[0], drops)[0]

    customers = valid_customer_rows(raw.slice("customers", None, dates[-1]))
    records = customers.groupBy("customer_id", "ingest_date").agg(F.max(F.struct(*TIE_BREAK)).alias("r")).select(
        "customer_id", "ingest_date", F.struct(day_number("ingest_date").alias("t"), F.col("r.has_robo_advice").alias("has_robo_advice")).alias("record")
    )
    # One exchange on customer_id serves both the per-day aggregation and the
    # window. Its input is one row per customer and drop, so no hot key, while
    # its output is expanded to every run date: the partition count is set here so
    # that adaptive execution does not merge it into a few tasks, and grows with the
    # customers so that a task can sort its rows in memory.
    parts = task_count(customers, CUSTOMERS_PER_TASK)
    daily = (
        daily_activity(raw, first, dates[-1])
        .unionByName(records, allowMissingColumns=True)
        .withColumn("t", day_number("ingest_date"))
        .drop("ingest_date")
        .repartition(parts, "customer_id")
    )
    t, gone = F.col("t"), F.col("t") + drops
    is_record = F.col("record").isNotNull()
    counts = (gone > d0) & ~is_record
    leaves = counts & ((gone <= d1) | (F.col("n_sum").isNotNull() & (gone <= last_block_end)))
    moves = F.array(
        F.struct(F.when(counts | is_record | F.col("electronic").isNotNull(), F.greatest(t, F.lit(d0))).alias("p"), F.lit(1).alias("sign")),
        F.struct(F.when(leaves, F.least(gone, F.lit(d1 + 1))).alias("p"), F.lit(-1).alias("sign")),
    )
    enters = F.col("move.sign") == 1
    activity = daily.withColumn("move", F.explode(moves)).where("move.p is not null").select(
        "customer_id",
        F.col("move.p").alias("p"),
        *[F.when(counts, F.col(m) * F.col("move.sign")).alias(m) for m in _DAILY_COUNTS],
        F.when(enters & (t >= d0), F.col("n_sum")).alias("n_in"),
        F.when(~enters, F.col("n_sum")).alias("n_out"),
        F.when(enters, F.col("electronic")).alias("electronic"),
        "record",
    )
    points = (
        activity.groupBy("customer_id", "p")
        .agg(
            *[F.sum(m).alias(m) for m in (*_DAILY_COUNTS, "n_in", "n_out")],
            F.max("electronic").alias("electronic"),
            F.max("record").alias("record"),
        )
        .withColumn("block", F.floor((F.least("p", F.lit(d1)) - d0) / drops))
    )
    by_customer = Window.partitionBy("customer_id").orderBy("block", "p")
    running = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy("customer_id", "block").orderBy("p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("customer_id", "block").orderBy(F.desc("p")).rowsBetween(Window.unboundedPreceding, -1)
    states = points.select(
        "customer_id",
        "p",
        F.lead("p").over(by_customer).alias("next_p"),
        *[F.coalesce(F.sum(m).over(running), F.lit(0)).alias(m) for m in _DAILY_COUNTS],
        (F.coalesce(F.sum("n_in").over(so_far), F.lit(0.0)) + F.coalesce(F.sum("n_out").over(later), F.lit(0.0))).alias("n_sum"),
        F.max("electronic").over(running).alias("e_statement_flag"),
        F.last("record", ignorenulls=True).over(running).alias("record"),
    ).where(F.col("record").isNotNull())
    until = F.least(F.coalesce(F.col("next_p") - 1, F.lit(d1)), F.lit(d1))
    days = F.sequence(F.date_from_unix_date("p"), F.date_from_unix_date(until))
    spread = states.where(F.col("p") <= until).select(
        F.explode(days).alias("day"), "customer_id", "record", "e_statement_flag", *_DAILY_MEASURES
    ).withColumn("run_date", F.date_format("day", "yyyy-MM-dd"))
    if len(dates) != len(date_range(dates[0], dates[-1])):
        spread = spread.where(F.col("run_date").isin(dates))

    def count_or_null(c: str) -> Column:
        return F.when(F.col(c) > 0, F.col(c))

    mean = (
        F.when(F.col("n_count") == 0, F.lit(None).cast("double"))
        .when((F.col("n_nan") > 0) | ((F.col("n_pos_inf") > 0) & (F.col("n_neg_inf") > 0)), F.lit(float("nan")))
        .when(F.col("n_pos_inf") > 0, F.lit(float("inf")))
        .when(F.col("n_neg_inf") > 0, F.lit(float("-inf")))
        .otherwise(F.col("n_sum") / F.col("n_count"))
    )
    return spread.select(
        "customer_id",
        F.col("record.has_robo_advice").alias("has_robo_advice"),
        robo_advice_flag("record.has_robo_advice").alias("robo_advice_flag"),
        count_or_null("t_total").cast("bigint").alias("trades_total_90d"),
        F.when(F.col("t_total") > 0, F.col("t_digital")).cast("bigint").alias("trades_digital_90d"),
        mean.alias("avg_notional_90d"),
        safe_ratio("t_digital", "t_total").alias("pct_trades_digital_90d"),
        F.col("logins").cast("bigint").alias("app_logins_30d"),
        F.col("webinars").cast("bigint").alias("webinars_90d"),
        F.coalesce("e_statement_flag", F.lit(0.0)).alias("e_statement_flag"),
        F.when(F.col("k_total") > 0, F.col("k_digital")).cast("bigint").alias("tickets_resolved_digital_90d"),
        count_or_null("k_total").cast("bigint").alias("tickets_total_90d"),
        safe_ratio("k_digital", "k_total").alias("pct_tickets_resolved_digital_90d"),
        F.col("run_date").alias("asof_date"),
        F.col("run_date").alias("dt"),
    )
