"""Counts of events around other events, without joining pairs.

Both kinds of event go into one stream per customer and day, in order of time.
A running count over a day, plus the count of all days before it, gives the
number of events up to any moment; a window's count is the difference of two
such numbers. Days keep the partitions small: one account can hold a tenth of
all events, but no more than its share of a single day lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def count_around(moments: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """``moments`` with the customer's ``events`` in the days before and after each.

    Both have customer_id and a timestamp ``t``. Counts go to ``before``
    (t - days <= event < t) and ``after`` (t < event <= t + days). Events at the
    moment itself count for neither, events at the far ends count. Repeated
    events count each time. Rows without a customer_id or ``t`` must be left out before;
    rows of ``moments`` must differ.
    """
    own = [c for c in moments.columns if c != "customer_id"]
    at, span = F.unix_micros("t"), days * DAY
    # A probe with place 0 counts events before its time, one with place 2 also those at it.
    probes = [(at, 0, 1, 0), (at - span, 0, -1, 0), (at + span, 2, 0, 1), (at, 2, 0, -1)]
    parts = [F.struct(p.alias("at"), F.lit(place).alias("place"), F.lit(b).alias("b"), F.lit(a).alias("a")) for p, place, b, a in probes]
    asked = moments.select("customer_id", F.struct(*own).alias("moment"), F.explode(F.array(*parts)).alias("probe")).select(
        "customer_id", "probe.at", "probe.place", F.lit(0).cast("long").alias("n"), "moment", "probe.b", "probe.a"
    )
    known = events.join(moments.select("customer_id").distinct(), "customer_id", "left_semi")
    counted = known.groupBy("customer_id", at.alias("at")).agg(F.count("*").alias("n")).select("*", F.lit(1).alias("place"))
    stream = asked.unionByName(counted, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / DAY))

    in_day = Window.partitionBy("customer_id", "day").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = stream.groupBy("customer_id", "day").agg(F.sum("n").alias("n"))
    before_day = totals.select("customer_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_day"))
    reached = stream.withColumn("in_day", F.sum("n").over(in_day)).where("place <> 1").join(before_day, ["customer_id", "day"])
    up_to = F.col("before_day") + F.col("in_day")
    return (
        reached.groupBy("customer_id", "moment")
        .agg(F.sum(up_to * F.col("b")).alias("before"), F.sum(up_to * F.col("a")).alias("after"))
        .select("customer_id", "moment.*", "before", "after")
    )
