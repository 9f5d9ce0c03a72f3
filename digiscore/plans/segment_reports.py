"""Score-band segments published day by day, and the reports over them.

The band label of a customer is cdi div 20; hysteresis keeps yesterday's
published segment for moves under the delta. The history is published in
date order into its own cdi_segments_daily table, registered for SQL with the
view over all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import MODEL_INPUTS, Calendar, MonitorConfig
from digiscore.operators import drift
from digiscore.operators.segments import (
    band_label,
    compare_deltas,
    segment_churn,
    segment_personas,
    segment_sizes,
    segment_transitions,
    shared_pairs,
)
from digiscore.plans.history import metrics_for, publish_segments, published_pair, write_metrics
from digiscore.plans.jobs import DailyJob, report_job, require_rows
from digiscore.plans.sql_parts import CAL, PREV_DATE, RUN_DATE, scores_multi_ctes
from digiscore.sources.catalog import SEGMENTS_VIEW, register_segment_table
from digiscore.sources.raw import RawDrops
from digiscore.sources.tables import DatedTable

BANDED = "banded"


def banded_history(job: DailyJob, days: list[str], monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Publish band segments for ``days`` (scores from cdi_daily) and return customer_id, dt, cdi, segment."""
    job.score_history(days)
    scores = job.warehouse.cdi_daily

    def labels_of(day: str) -> DataFrame:
        s = scores.read_day(day)
        return s.select("customer_id", "cdi", band_label("cdi", monitor.band_width).alias("label"))

    target = job.warehouse.sub(BANDED).segments
    out = publish_segments(target, days, labels_of, monitor.hysteresis_delta)
    return out.select("customer_id", "dt", "cdi", "segment")


def banded_segment_history(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Band segments with hysteresis for every date of the history window, published in date order."""
    job = report_job(spark, sf_dir)
    out = banded_history(job, cal.history_dates())
    register_segment_table(spark, job.warehouse.sub(BANDED))
    return out


def banded_ctes(first: str, last: str, delta: float = 10.0) -> str:
    """banded(customer_id, dt, cdi, segment): the carried-forward band segments in closed form."""
    return f"""{scores_multi_ctes(first, last)},
lab AS (
  SELECT customer_id, dt, cdi, cdi // 20 AS label,
         lag(dt) OVER (PARTITION BY customer_id ORDER BY dt) AS prev_dt,
         lag(cdi) OVER (PARTITION BY customer_id ORDER BY dt) AS prev_cdi
  FROM scores_m
),
rs AS (
  SELECT *, CASE WHEN dt = '{first}' OR prev_dt IS NULL
                  OR prev_dt <> strftime(CAST(dt AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
                  OR abs(cdi - prev_cdi) >= {delta} THEN label END AS reset_label
  FROM lab
),
banded AS (
  SELECT customer_id, dt, cdi,
         (last_value(reset_label IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY dt
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER AS segment,
         label
  FROM rs
)"""


BANDED_HISTORY = banded_ctes(CAL.history_start, RUN_DATE)

BANDED_SEGMENT_HISTORY_SQL = f"WITH {BANDED_HISTORY} SELECT customer_id, dt, cdi, segment FROM banded"


def _day(spark: SparkSession, sf_dir: str, cal: Calendar, day: str) -> DataFrame:
    return banded_segment_history(spark, sf_dir, cal).where(F.col("dt") == day)


def segment_sizes_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Customers per published segment on the run date."""
    return segment_sizes(_day(spark, sf_dir, cal, cal.run_date), [])


SEGMENT_SIZES_DAY_SQL = (
    f"WITH {BANDED_HISTORY} SELECT segment, count(*)::BIGINT AS customers FROM banded WHERE dt = '{RUN_DATE}' GROUP BY segment"
)


def segment_sizes_series(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Customers per published segment for every date of the history window."""
    return segment_sizes(banded_segment_history(spark, sf_dir, cal), ["dt"])


SEGMENT_SIZES_SERIES_SQL = (
    f"WITH {BANDED_HISTORY} SELECT dt, segment, count(*)::BIGINT AS customers FROM banded GROUP BY dt, segment"
)


def _pairs(spark: SparkSession, sf_dir: str, cal: Calendar) -> DataFrame:
    hist = banded_segment_history(spark, sf_dir, cal)
    today = hist.where(F.col("dt") == cal.run_date)
    prev = hist.where(F.col("dt") == cal.previous_date).withColumn("dt", F.lit(cal.run_date))
    return shared_pairs(today, prev, ["dt"])


def segment_churn_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Share of customers present on both days whose published segment changed."""
    return segment_churn(_pairs(spark, sf_dir, cal), ["dt"])


CHURN_SQL = """SELECT t.dt, count(*)::BIGINT AS shared,
       count(*) FILTER (WHERE t.segment <> p.segment)::BIGINT AS changed,
       count(*) FILTER (WHERE t.segment <> p.segment) / count(*) AS churn
FROM banded t JOIN banded p ON p.customer_id = t.customer_id
 AND p.dt = strftime(CAST(t.dt AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')"""

SEGMENT_CHURN_DAY_SQL = f"WITH {BANDED_HISTORY} {CHURN_SQL} WHERE t.dt = '{RUN_DATE}' GROUP BY t.dt"


def segment_churn_series(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Daily churn between consecutive dates of the history window."""
    hist = banded_segment_history(spark, sf_dir, cal)
    prev = hist.withColumn("dt", F.date_format(F.date_add(F.to_date("dt"), 1), "yyyy-MM-dd"))
    return segment_churn(shared_pairs(hist, prev, ["dt"]), ["dt"])


SEGMENT_CHURN_SERIES_SQL = f"WITH {BANDED_HISTORY} {CHURN_SQL} GROUP BY t.dt"


def segment_transitions_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Customers per (yesterday's segment, today's segment) pair."""
    return segment_transitions(_pairs(spark, sf_dir, cal))


SEGMENT_TRANSITIONS_DAY_SQL = f"""
WITH {BANDED_HISTORY}
SELECT p.segment AS segment_prev, t.segment, count(*)::BIGINT AS customers
FROM banded t JOIN banded p ON p.customer_id = t.customer_id AND p.dt = '{PREV_DATE}' AND t.dt = '{RUN_DATE}'
GROUP BY ALL
"""


def segment_score_profile_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Per published segment on the run date: customers and their score mean, minimum and maximum."""
    return _day(spark, sf_dir, cal, cal.run_date).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("cdi").alias("cdi_mean"),
        F.min("cdi").alias("cdi_min"),
        F.max("cdi").alias("cdi_max"),
    )


SEGMENT_SCORE_PROFILE_DAY_SQL = f"""
WITH {BANDED_HISTORY}
SELECT segment, count(*)::BIGINT AS customers, avg(cdi) AS cdi_mean, min(cdi) AS cdi_min, max(cdi) AS cdi_max
FROM banded WHERE dt = '{RUN_DATE}' GROUP BY segment
"""


def hysteresis_effect_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """How hysteresis acted on the run date: new customers, label changes held back and let through."""
    hist = banded_segment_history(spark, sf_dir, cal)
    today = hist.where(F.col("dt") == cal.run_date).withColumn("label", band_label("cdi", monitor.band_width))
    prev = hist.where((F.col("dt") == cal.previous_date) & F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("segment").alias("segment_prev")
    )
    j = today.join(prev, "customer_id", "left")
    old = F.col("segment_prev").isNotNull() & F.col("customer_id").isNotNull()
    changed = old & (F.col("label") != F.col("segment_prev"))
    held = changed & (F.col("segment") == F.col("segment_prev"))

    def n(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return j.agg(
        F.count(F.lit(1)).alias("customers"),
        n(~old).alias("new_customers"),
        n(changed).alias("label_changed"),
        n(held).alias("held"),
    ).select(
        F.lit(cal.run_date).alias("dt"),
        "customers",
        "new_customers",
        "label_changed",
        "held",
        (F.col("label_changed") - F.col("held")).alias("switched"),
    )


HYSTERESIS_EFFECT_DAY_SQL = f"""
WITH {BANDED_HISTORY},
j AS (SELECT t.*, p.segment AS segment_prev FROM banded t LEFT JOIN banded p
      ON p.customer_id = t.customer_id AND p.dt = '{PREV_DATE}' WHERE t.dt = '{RUN_DATE}')
SELECT '{RUN_DATE}' AS dt, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE segment_prev IS NULL)::BIGINT AS new_customers,
       count(*) FILTER (WHERE segment_prev IS NOT NULL AND label <> segment_prev)::BIGINT AS label_changed,
       count(*) FILTER (WHERE segment_prev IS NOT NULL AND label <> segment_prev AND segment = segment_prev)::BIGINT AS held,
       (count(*) FILTER (WHERE segment_prev IS NOT NULL AND label <> segment_prev)
        - count(*) FILTER (WHERE segment_prev IS NOT NULL AND label <> segment_prev AND segment = segment_prev))::BIGINT AS switched
FROM j
"""


def preview_segments(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), n: int = 10) -> DataFrame:
    """The first rows of the segment view, ordered by customer_id then dt (a top-n report)."""
    banded_segment_history(spark, sf_dir, cal)
    return spark.table(SEGMENTS_VIEW).orderBy("customer_id", "dt").limit(n).select("customer_id", "cdi", "segment", "dt")


PREVIEW_SEGMENTS_SQL = (
    f"WITH {BANDED_HISTORY} SELECT customer_id, cdi, segment, dt FROM banded ORDER BY customer_id, dt LIMIT 10"
)


def _scores_pair_hist(spark: SparkSession, sf_dir: str, days: list[str]) -> DataFrame:
    job = report_job(spark, sf_dir)
    return job.score_history(days)


def baseline_histogram_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Ten bins of yesterday's score range with both days' counts and shares."""
    scores = _scores_pair_hist(spark, sf_dir, [cal.previous_date, cal.run_date])
    base = scores.where(F.col("dt") == cal.previous_date).withColumn("dt", F.lit(cal.run_date))
    actual = scores.where(F.col("dt") == cal.run_date)
    return drift.histogram(base, actual, monitor).select(
        "bin", "lo_edge", "hi_edge", "expected_count", "actual_count", "expected_share", "actual_share", "actual_dropped"
    )


def _hist_sql(first: str, last: str) -> str:
    return f"""{scores_multi_ctes(first, last)},
b AS (SELECT strftime(CAST(dt AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d') AS dt, cdi FROM scores_m),
bounds AS (SELECT dt, CASE WHEN min(cdi) = max(cdi) THEN min(cdi) - 0.5 ELSE min(cdi) END::DOUBLE AS lo,
                  CASE WHEN min(cdi) = max(cdi) THEN max(cdi) + 0.5 ELSE max(cdi) END::DOUBLE AS hi,
                  count(*) AS baseline_rows FROM b GROUP BY dt),
eb AS (SELECT b.dt, least(floor(10 * (cdi - lo) / (hi - lo)), 9)::INTEGER AS bin FROM b JOIN bounds USING (dt)),
ab AS (SELECT a.dt, CASE WHEN cdi BETWEEN lo AND hi THEN least(floor(10 * (cdi - lo) / (hi - lo)), 9)::INTEGER END AS bin
       FROM scores_m a JOIN bounds USING (dt)),
grid AS (SELECT dt, lo, hi, baseline_rows, unnest(range(10)) AS bin FROM bounds),
tot AS (SELECT dt, count(bin) AS in_range, count(*) - count(bin) AS dropped FROM ab GROUP BY dt),
hist AS (
  SELECT g.dt, g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / 10 AS lo_edge, lo + (g.bin + 1) * (hi - lo) / 10 AS hi_edge,
         (SELECT count(*) FROM eb WHERE eb.dt = g.dt AND eb.bin = g.bin)::BIGINT AS expected_count,
         (SELECT count(*) FROM ab WHERE ab.dt = g.dt AND ab.bin = g.bin)::BIGINT AS actual_count,
         baseline_rows, tot.in_range, tot.dropped::BIGINT AS actual_dropped
  FROM grid g JOIN tot USING (dt)
),
shares AS (SELECT *, expected_count / greatest(baseline_rows, 1) AS expected_share,
                     actual_count / greatest(in_range, 1) AS actual_share FROM hist)"""


BASELINE_HISTOGRAM_DAY_SQL = f"""
WITH {_hist_sql(PREV_DATE, RUN_DATE)}
SELECT bin, lo_edge, hi_edge, expected_count, actual_count, expected_share, actual_share, actual_dropped
FROM shares WHERE dt = '{RUN_DATE}'
"""


def psi_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Stability index of the run date's scores against the day before."""
    scores = _scores_pair_hist(spark, sf_dir, [cal.previous_date, cal.run_date])
    base = scores.where(F.col("dt") == cal.previous_date).withColumn("dt", F.lit(cal.run_date))
    actual = scores.where(F.col("dt") == cal.run_date)
    return drift.psi(drift.histogram(base, actual, monitor), monitor)


PSI_SQL = "sum((actual_share - expected_share) * ln((actual_share + 1e-6) / (expected_share + 1e-6)))"

PSI_DAY_SQL = f"""
WITH {_hist_sql(PREV_DATE, RUN_DATE)}
SELECT dt, {PSI_SQL} AS psi, any_value(baseline_rows)::BIGINT AS baseline_rows,
       any_value(in_range)::BIGINT AS actual_in_range, any_value(actual_dropped)::BIGINT AS actual_dropped
FROM shares WHERE dt = '{RUN_DATE}' GROUP BY dt
"""


def psi_series(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Stability index of each date of the history window (after its first) against the day before."""
    days = cal.history_dates()
    scores = _scores_pair_hist(spark, sf_dir, days)
    base = scores.where(F.col("dt") < days[-1]).withColumn(
        "dt", F.date_format(F.date_add(F.to_date("dt"), 1), "yyyy-MM-dd")
    )
    actual = scores.where(F.col("dt") > days[0])
    return drift.psi(drift.histogram(base, actual, monitor), monitor).select("dt", "psi", "actual_dropped")


PSI_SERIES_SQL = f"""
WITH {_hist_sql(CAL.history_start, RUN_DATE)}
SELECT dt, {PSI_SQL} AS psi, any_value(actual_dropped)::BIGINT AS actual_dropped
FROM shares WHERE dt > '{CAL.history_start}' AND dt <= '{RUN_DATE}' GROUP BY dt
"""


def _metrics_table(job: DailyJob):
    return job.warehouse.sub(BANDED).metrics


def daily_metrics_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """The run date's metric rows over band segments, written under dt=D (a rerun replaces them)."""
    job = report_job(spark, sf_dir)
    segs = banded_history(job, cal.history_dates())
    rows = metrics_for(segs, [cal.run_date])
    return write_metrics(_metrics_table(job), rows, [cal.run_date]).select("dt", "metric", "segment", "value")


def _metrics_sql(where: str) -> str:
    return f"""
WITH {BANDED_HISTORY},
hp AS (SELECT customer_id, strftime(CAST(dt AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d') AS dt, cdi, segment FROM banded),
b AS (SELECT dt, cdi FROM hp),
bounds AS (SELECT dt, CASE WHEN min(cdi) = max(cdi) THEN min(cdi) - 0.5 ELSE min(cdi) END::DOUBLE AS lo,
                  CASE WHEN min(cdi) = max(cdi) THEN max(cdi) + 0.5 ELSE max(cdi) END::DOUBLE AS hi,
                  count(*) AS baseline_rows FROM b GROUP BY dt),
eb AS (SELECT b.dt, least(floor(10 * (cdi - lo) / (hi - lo)), 9)::INTEGER AS bin FROM b JOIN bounds USING (dt)),
ab AS (SELECT a.dt, CASE WHEN cdi BETWEEN lo AND hi THEN least(floor(10 * (cdi - lo) / (hi - lo)), 9)::INTEGER END AS bin
       FROM banded a JOIN bounds USING (dt)),
grid AS (SELECT dt, baseline_rows, unnest(range(10)) AS bin FROM bounds),
tot AS (SELECT dt, count(bin) AS in_range FROM ab GROUP BY dt),
hist AS (SELECT g.dt, (SELECT count(*) FROM eb WHERE eb.dt = g.dt AND eb.bin = g.bin) / greatest(baseline_rows, 1) AS expected_share,
                (SELECT count(*) FROM ab WHERE ab.dt = g.dt AND ab.bin = g.bin) / greatest(tot.in_range, 1) AS actual_share
         FROM grid g JOIN tot USING (dt)),
m AS (
  SELECT dt, 'CDI_Mean' AS metric, NULL::INTEGER AS segment, avg(cdi)::DOUBLE AS value FROM banded GROUP BY dt
  UNION ALL SELECT dt, 'CDI_StdDev', NULL, stddev_pop(cdi) FROM banded GROUP BY dt
  UNION ALL SELECT dt, 'Segment_Size', segment, count(*) FROM banded GROUP BY dt, segment
  UNION ALL SELECT dt, 'PSI_CDI', NULL, {PSI_SQL} FROM hist GROUP BY dt
  UNION ALL SELECT t.dt, 'Segment_Churn', NULL, count(*) FILTER (WHERE t.segment <> p.segment) / count(*)
    FROM banded t JOIN hp p USING (customer_id, dt) GROUP BY t.dt
  UNION ALL SELECT DISTINCT dt, 'RunCompleted', NULL, 1.0 FROM banded
)
SELECT dt, metric, segment, value FROM m WHERE {where}
"""


DAILY_METRICS_DAY_SQL = _metrics_sql(f"dt = '{RUN_DATE}'")


def daily_metrics_history(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """Metric rows of every date of the history window, keyed by dt; reruns replace their dates."""
    job = report_job(spark, sf_dir)
    days = cal.history_dates()
    segs = banded_history(job, days)
    return write_metrics(_metrics_table(job), metrics_for(segs, days), days).select("dt", "metric", "segment", "value")


DAILY_METRICS_HISTORY_SQL = _metrics_sql(f"dt BETWEEN '{CAL.history_start}' AND '{RUN_DATE}'")


def computed_alarm_board(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """The three alarm rules evaluated on the job's own metrics table over the history window."""
    from digiscore.operators import alarms

    rows = daily_metrics_history(spark, sf_dir, cal).where(F.col("segment").isNull())
    grid = alarms.day_grid(spark, cal.history_dates())
    return alarms.alarm_states(alarms.alarm_inputs(rows), grid, monitor).select(
        "dt", "missing_run", "psi_high", "churn_high", "any_alarm"
    )


COMPUTED_ALARM_BOARD_SQL = f"""
WITH mh AS ({DAILY_METRICS_HISTORY_SQL}),
i AS (SELECT dt, sum(CASE WHEN metric = 'RunCompleted' THEN value END) AS run_sum,
             avg(CASE WHEN metric = 'PSI_CDI' THEN value END) AS psi_avg,
             avg(CASE WHEN metric = 'Segment_Churn' THEN value END) AS churn_avg
      FROM mh WHERE segment IS NULL GROUP BY dt),
d AS (SELECT strftime(x, '%Y-%m-%d') AS dt FROM range(DATE '{CAL.history_start}', DATE '{RUN_DATE}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
st AS (SELECT d.dt, coalesce(run_sum, 0.0) < 1 AS missing_run, coalesce(psi_avg > 0.2, false) AS psi_high,
              coalesce(churn_avg > 0.25, false) AS churn_high FROM d LEFT JOIN i USING (dt))
SELECT dt, missing_run, psi_high, churn_high, missing_run OR psi_high OR churn_high AS any_alarm FROM st
"""


def banded_segments_windowed(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """Band segments with hysteresis for the whole history window in one windowed job.

    The day-by-day rule keeps yesterday's segment while the customer is present
    every day and each daily move stays under the delta, so a segment is the
    label of the customer's latest reset date. Computing that with a window per
    customer replaces one job per date with a single shuffle, for backfills of
    long ranges; it returns the same rows as ``banded_segment_history``.
    """
    from digiscore.operators.segments import carry_forward
    from digiscore.plans.score_reports import score_history_of

    days = cal.history_dates()
    scores = score_history_of(spark, sf_dir, days)
    labels = scores.withColumn("label", band_label("cdi", monitor.band_width))
    return carry_forward(labels, days[0], monitor.hysteresis_delta).select("customer_id", "dt", "cdi", "segment")


BANDED_SEGMENTS_WINDOWED_SQL = BANDED_SEGMENT_HISTORY_SQL


COMPARED_DELTAS = (0, 5, 10, 15, 20)


def hysteresis_delta_comparison(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), monitor: MonitorConfig = MonitorConfig()) -> DataFrame:
    """How different hysteresis deltas trade segment flip-flops against segments that lag behind the score."""
    from digiscore.plans.score_reports import score_history_of

    scores = score_history_of(spark, sf_dir, cal.history_dates())
    return compare_deltas(scores.withColumn("label", band_label("cdi", monitor.band_width)), COMPARED_DELTAS)


def _delta_sql(delta: int) -> str:
    return f"""SELECT * FROM (WITH {banded_ctes(CAL.history_start, RUN_DATE, delta)}
SELECT {delta} AS delta, count(*) FILTER (WHERE t.segment <> p.segment)::BIGINT AS changes,
       count(*) FILTER (WHERE t.segment <> p.segment AND t.segment = q.segment)::BIGINT AS flip_flops,
       count(*) FILTER (WHERE t.segment <> t.label)::BIGINT AS off_label
FROM banded t
LEFT JOIN banded p ON p.customer_id = t.customer_id AND CAST(p.dt AS DATE) = CAST(t.dt AS DATE) - 1
LEFT JOIN banded q ON q.customer_id = t.customer_id AND CAST(q.dt AS DATE) = CAST(t.dt AS DATE) - 2)"""


HYSTERESIS_DELTA_COMPARISON_SQL = " UNION ALL ".join(_delta_sql(d) for d in COMPARED_DELTAS)


def segment_personas_day(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """What sets each published segment of the run date apart: its average model inputs against all customers'."""
    from digiscore.operators.features import build_features

    segments = banded_segments_windowed(spark, sf_dir, cal).where(F.col("dt") == cal.run_date).select("customer_id", "segment")
    return segment_personas(segments, build_features(RawDrops(spark, sf_dir), cal.run_date))


_INPUT_ROWS = " UNION ALL ".join(
    f"SELECT segment, '{c}' AS input, CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN 0.0 ELSE {c}::DOUBLE END AS value FROM joined"
    for c in MODEL_INPUTS
)

SEGMENT_PERSONAS_DAY_SQL = f"""
WITH {BANDED_HISTORY},
joined AS (SELECT * FROM banded JOIN features_m USING (customer_id, dt) WHERE dt = '{RUN_DATE}'),
v AS ({_INPUT_ROWS}),
everyone AS (SELECT input, avg(value) AS m, stddev_pop(value) AS s FROM v GROUP BY input)
SELECT segment, input, count(*)::BIGINT AS customers, avg(value) AS mean,
       CASE WHEN any_value(s) > 0 THEN (avg(value) - any_value(m)) / any_value(s) ELSE 0.0 END AS lift
FROM v JOIN everyone USING (input) GROUP BY segment, input
"""


def metrics_from_parquet_segments(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """The run date's metric rows when its segments were published as Parquet and the day before as CSV."""
    job = report_job(spark, sf_dir)
    history = banded_history(job, cal.history_dates())
    published = job.warehouse.sub("mixed_formats").segments
    published.write(history.where(F.col("dt") == cal.previous_date), cal.previous_date)
    DatedTable(spark, published.root, published.schema).write(history.where(F.col("dt") == cal.run_date), cal.run_date)
    segments = published_pair(published, cal.run_date)
    require_rows(segments.where(F.col("dt") == cal.run_date), f"segments of {cal.run_date}")
    return metrics_for(segments, [cal.run_date]).select("dt", "metric", "segment", "value")


METRICS_FROM_PARQUET_SEGMENTS_SQL = DAILY_METRICS_DAY_SQL
