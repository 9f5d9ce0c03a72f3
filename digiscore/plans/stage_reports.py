"""Which stages of the daily job are done and up to date, judged by the files they wrote.

``stored_files`` lists the files below the job's storage root. A folder is
complete when it holds a ``_SUCCESS`` marker, which is written last; a stage of
a date is complete when all its folders are. The listing is reduced to one time
per date and stage in one pass; everything after that works on one row per date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digiscore.config import RAW_TABLES, Calendar, ModelConfig
from digiscore.plans.sql_parts import CAL, RUN_DATE
from digiscore.sources.tables import SUCCESS_MARKER

# Stages in the order they run, with the folders each one writes for a date.
STAGE_FOLDERS: dict[str, tuple[str, ...]] = {
    "curate": tuple(f"curated/dt={{day}}/{t}" for t in RAW_TABLES),
    "features": ("features/dt={day}",),
    "scores": ("cdi_daily/dt={day}",),
    "model": ("models/as_of={day}",),
    "segments": ("cdi_segments_daily/dt={day}",),
    "metrics": ("metrics/dt={day}",),
}


def stage_times(files: DataFrame, days: list[str]) -> DataFrame:
    """One row per date of ``days``: dt and, for each stage, when it was completed (null if it was not).

    ``files`` has file_path and modified_at. Repeated rows, data files and
    markers in other places change nothing.
    """
    spark = files.sparkSession
    markers = [
        (day, stage, f"{folder.format(day=day)}/{SUCCESS_MARKER}")
        for day in days
        for stage, folders in STAGE_FOLDERS.items()
        for folder in folders
    ]
    expected = F.broadcast(spark.createDataFrame(markers, "dt string, stage string, file_path string"))
    found = files.where(F.col("file_path").endswith(f"/{SUCCESS_MARKER}")).join(expected, "file_path")
    folders = found.groupBy("dt", "stage", "file_path").agg(F.max("modified_at").alias("at"))
    times = folders.groupBy("dt").agg(
        *[
            F.when(
                F.count(F.when(F.col("stage") == stage, 1)) == len(paths), F.max(F.when(F.col("stage") == stage, F.col("at")))
            ).alias(stage)
            for stage, paths in STAGE_FOLDERS.items()
        ]
    )
    return spark.createDataFrame([(d,) for d in days], "dt string").join(times, "dt", "left")


def last_completed(times: DataFrame) -> DataFrame:
    """The stage each date completed last (the later stage on a tie), and whether its run is complete."""
    done = [
        F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("at"), F.lit(i).alias("step"), F.lit(s).alias("stage")))
        for i, s in enumerate(STAGE_FOLDERS)
    ]
    all_done = reduce(Column.__and__, [F.col(s).isNotNull() for s in STAGE_FOLDERS])
    return times.withColumn("last", F.array_max(F.array(*done))).select(
        "dt",
        F.col("last.stage").alias("last_stage"),
        F.col("last.at").alias("completed_at"),
        (all_done & (F.col("last.stage") == "metrics")).alias("run_complete"),
    )


def run_completion_by_stage(spark: SparkSession, sf_dir: str, cal: Calendar = Calendar()) -> DataFrame:
    """For each date, the stage of the daily job that completed last, also for dates that never ran."""
    return last_completed(stage_times(spark.read.parquet(f"{sf_dir}/stored_files.parquet"), cal.span_dates()))


def outdated_stages(times: DataFrame, training_partitions: int) -> DataFrame:
    """(dt, stage, completed_at, older_than_input, outdated) for each complete stage.

    ``times`` holds one row for every date of an unbroken range, as
    ``stage_times`` returns it. Features read the curated drops of all dates so
    far, the model the latest ``training_partitions`` feature dates, segments
    also the segments of the day before, and metrics the segments of both days.
    """
    by_date = Window.orderBy("dt")  # one row per date, whatever the volume
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    training = Window.orderBy("feature_dates").rangeBetween(-(training_partitions - 1), 0)
    chain = Window.partitionBy("breaks").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)

    def newer(stage: str, *inputs: str) -> Column:
        latest = F.greatest(*inputs) if len(inputs) > 1 else F.col(inputs[0])
        return F.coalesce(latest > F.col(stage), F.lit(False))

    t = (
        times.withColumn("drops", F.max("curate").over(so_far))
        .withColumn("feature_dates", F.count("features").over(so_far))
        .withColumn("breaks", F.count(F.when(F.col("segments").isNull(), 1)).over(so_far))
        .withColumn("segments_before", F.lag("segments").over(by_date))
        .withColumn("curate_older", F.lit(False))
        .withColumn("curate_outdated", F.lit(False))
        .withColumn("features_older", newer("features", "drops"))
        .withColumn("features_outdated", F.col("features_older"))
        .withColumn("trained_on", F.max("features").over(training))
        .withColumn("scores_older", newer("scores", "features"))
        .withColumn("scores_outdated", F.col("scores").isNotNull() & (F.col("scores_older") | F.col("features_outdated")))
        .withColumn("model_older", newer("model", "trained_on"))
        .withColumn(
            "model_outdated", F.col("model").isNotNull() & (F.col("model_older") | F.max("features_outdated").over(training))
        )
        .withColumn("segments_older", newer("segments", "features", "scores", "model", "segments_before"))
        .withColumn(
            "segments_stale",
            F.col("segments").isNotNull()
            & (F.col("segments_older") | F.col("features_outdated") | F.col("scores_outdated") | F.col("model_outdated")),
        )
        # An outdated day passes on to the days after it until a day without segments breaks the chain.
        .withColumn("segments_outdated", F.max("segments_stale").over(chain))
        .withColumn("metrics_older", newer("metrics", "segments", "segments_before"))
        .withColumn(
            "metrics_outdated",
            F.col("metrics_older") | F.col("segments_outdated") | F.lag("segments_outdated", 1, False).over(by_date),
        )
    )
    rows = [
        F.struct(
            F.lit(s).alias("stage"),
            F.col(s).alias("completed_at"),
            F.col(f"{s}_older").alias("older_than_input"),
            F.col(f"{s}_outdated").alias("outdated"),
        )
        for s in STAGE_FOLDERS
    ]
    return t.select("dt", F.inline(F.array(*rows))).where("completed_at IS NOT NULL")


def outdated_partitions(
    spark: SparkSession, sf_dir: str, cal: Calendar = Calendar(), model: ModelConfig = ModelConfig()
) -> DataFrame:
    """Written partitions that are older than the data they were made from, directly or through their inputs."""
    files = spark.read.parquet(f"{sf_dir}/stored_files.parquet")
    return outdated_stages(stage_times(files, cal.span_dates()), model.training_partitions)


_FOLDER_ROWS = ", ".join(
    f"({i}, '{stage}', '{folder.split('{day}')[0]}', '{folder.split('{day}')[1]}')"
    for i, (stage, folders) in enumerate(STAGE_FOLDERS.items())
    for folder in folders
)

_STAGES_DONE = f"""
days AS (SELECT strftime(x, '%Y-%m-%d') AS dt
         FROM range(DATE '{CAL.span_start}', DATE '{RUN_DATE}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
folders(step, stage, head, tail) AS (VALUES {_FOLDER_ROWS}),
markers AS (SELECT dt, step, stage, (SELECT max(modified_at) FROM stored_files WHERE file_path = head || dt || tail || '/_SUCCESS') AS written
            FROM days, folders),
done AS (SELECT dt, step, stage, max(written) AS written FROM markers GROUP BY ALL HAVING count(*) = count(written))"""

RUN_COMPLETION_BY_STAGE_SQL = f"""
WITH {_STAGES_DONE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY written DESC, step DESC) AS place, count(*) OVER (PARTITION BY dt) AS n FROM done)
SELECT dt, stage AS last_stage, written AS completed_at, coalesce(n = 6 AND stage = 'metrics', false) AS run_complete
FROM days LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (dt)
"""

# States each stage's inputs as pairs of partitions and follows them until nothing new is found.
OUTDATED_PARTITIONS_SQL = f"""
WITH RECURSIVE {_STAGES_DONE},
reads AS (
  SELECT o.dt, o.stage, o.written, i.dt AS in_dt, i.stage AS in_stage, i.written AS in_written
  FROM done o JOIN done i ON i.dt <= o.dt AND (
       o.stage = 'features' AND i.stage = 'curate'
    OR o.stage = 'scores' AND i.stage = 'features' AND i.dt = o.dt
    OR o.stage = 'model' AND i.stage = 'features'
    OR o.stage = 'segments' AND i.stage IN ('features', 'scores', 'model') AND i.dt = o.dt
    OR o.stage = 'segments' AND i.stage = 'segments' AND CAST(i.dt AS DATE) = CAST(o.dt AS DATE) - 1
    OR o.stage = 'metrics' AND i.stage = 'segments' AND CAST(i.dt AS DATE) >= CAST(o.dt AS DATE) - 1)
  QUALIFY o.stage <> 'model' OR row_number() OVER (PARTITION BY o.dt, o.stage ORDER BY i.dt DESC) <= 90
),
older AS (SELECT DISTINCT dt, stage FROM reads WHERE in_written > written),
outdated AS (
  SELECT dt, stage FROM older
  UNION
  SELECT r.dt, r.stage FROM reads r JOIN outdated x ON r.in_dt = x.dt AND r.in_stage = x.stage
)
SELECT dt, stage, written AS completed_at, (dt, stage) IN (SELECT (dt, stage) FROM older) AS older_than_input,
       (dt, stage) IN (SELECT (dt, stage) FROM outdated) AS outdated
FROM done
"""
