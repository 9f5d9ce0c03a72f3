"""The daily job, stage by stage: curate, features, score, train, assign, metrics.

Each stage reads what the previous one wrote and replaces only the partition of
its run date, so a rerun of one date never touches another date. The stages
are also usable alone, which is what the backfills and reports do.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import RAW_TABLES, Settings, shift_date
from digiscore.operators.curation import curate, drop_counts
from digiscore.operators.features import build_feature_history, build_features
from digiscore.functions.scoring import with_score
from digiscore.session import snapshot_workspace, workspace
from digiscore.sources.raw import MissingInputError, RawDrops
from digiscore.sources.warehouse import CuratedDrops, Warehouse


#: Models that are fitted at the same time; their many short jobs leave most of a cluster idle otherwise.
FITS_AT_A_TIME = 4


class EmptyInputError(RuntimeError):
    """A stage found no rows where it needs some."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise EmptyInputError(f"no rows: {what}")
    return df


class DailyJob:
    """All stages of the daily job over one raw input root and one warehouse."""

    def __init__(self, spark: SparkSession, raw_root: str, warehouse_root: str | None = None, settings: Settings | None = None):
        self.spark = spark
        self.raw = RawDrops(spark, raw_root)
        self.warehouse = Warehouse(spark, warehouse_root or workspace(spark, raw_root))
        self.settings = settings or Settings()

    # ---- curation -------------------------------------------------------
    def curate(self, days: Sequence[str]) -> DataFrame:
        """Curate the drops of the given dates, replacing only those dates.

        The seven tables are independent, so their write jobs are submitted
        together and share the cluster. Returns rows and unparsable
        timestamps per table and drop.
        """
        days = sorted(set(days))
        for table in RAW_TABLES:
            if not self.raw.has_table(table):
                raise MissingInputError(f"raw input {table!r} is missing")

        def write(table: str) -> None:
            rows = self.raw.table(table).where(F.col("ingest_date").isin(days))
            self.warehouse.curated(table).write_many(curate(table, rows).withColumn("dt", F.col("ingest_date")), days)

        with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
            list(pool.map(write, RAW_TABLES))
        reports = [
            drop_counts(t, self.warehouse.curated(t).read(days).withColumn("ingest_date", F.col("dt")), by_drop=True)
            for t in RAW_TABLES
        ]
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        return out

    def curate_day(self, day: str) -> DataFrame:
        """Curate one drop: every input must exist; seven report rows."""
        for table in RAW_TABLES:
            self.raw.drop(table, day)  # raises when the drop lacks the input
        self.curate([day])
        parts = [drop_counts(t, self.warehouse.curated(t).read_day(day), by_drop=False) for t in RAW_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def curate_missing(self, day: str) -> None:
        """Curate the drops up to ``day`` of which any table was never curated.

        Features read 90 drops and training reads 90 feature dates, so a date
        needs more than its own drop.
        """
        first = min(d for t in RAW_TABLES if (d := self.raw.table(t).agg(F.min("ingest_date")).first()[0]))
        done = set.intersection(*(set(self.warehouse.curated(t).dates()) for t in RAW_TABLES))
        missing = [d for d in _dates(first, day) if d not in done]
        if missing:
            self.curate(missing)

    def curated(self) -> CuratedDrops:
        return CuratedDrops(self.warehouse)

    # ---- features -------------------------------------------------------
    def build_features(self, day: str, source=None) -> DataFrame:
        """Write the feature partition of ``day`` and return it as written."""
        feats = build_features(source or self.raw, day)
        table = self.warehouse.features
        table.write(feats, day)
        return table.read_day(day)

    def build_feature_history(self, days: Sequence[str], source=None, only_missing: bool = True) -> DataFrame:
        """Write the feature partitions of many dates in one pass; skip complete ones."""
        table = self.warehouse.features
        days = sorted(set(days))
        todo = [d for d in days if not (only_missing and table.is_complete(d))]
        if todo:
            table.write_many(build_feature_history(source or self.raw, todo), todo)
        return table.read(days)

    def feature_rows(self, days: Sequence[str], source=None) -> DataFrame:
        """Feature rows of many dates: complete partitions as written, other dates computed without writing them."""
        table = self.warehouse.features
        days = sorted(set(days))
        todo = [d for d in days if not table.is_complete(d)]
        done = [d for d in days if d not in set(todo)]
        if not todo:
            return table.read(done)
        made = build_feature_history(source or self.raw, todo)
        return made.unionByName(table.read(done)) if done else made

    # ---- scores ---------------------------------------------------------
    def score(self, day: str) -> DataFrame:
        """Score the features of ``day`` into cdi_daily (header CSV) and return them as written."""
        feats = self.warehouse.features.read_day(day)
        if feats is None:
            raise EmptyInputError(f"no features for {day}")
        require_rows(feats, f"features of {day}")
        scores = with_score(feats, self.settings.weights).select("customer_id", "asof_date", "cdi")
        table = self.warehouse.cdi_daily
        table.write(scores, day)
        return table.read_day(day)

    def score_history(self, days: Sequence[str], source=None) -> DataFrame:
        """cdi_daily for many dates; dates with a complete partition are not redone."""
        table = self.warehouse.cdi_daily
        days = sorted(set(days))
        todo = [d for d in days if not table.is_complete(d)]
        if todo:
            feats = self.build_feature_history(todo, source)
            scores = with_score(feats, self.settings.weights).select("customer_id", "asof_date", "cdi", "dt")
            table.write_many(scores, todo)
        return table.read(days)

    def previous(self, day: str) -> str:
        return shift_date(day, -1)

    # ---- model ----------------------------------------------------------
    def training_dates(self, day: str, n: int | None = None, source=None) -> list[str]:
        """The n latest dates up to ``day`` with a non-empty feature partition.

        A date has feature rows exactly when some valid customer record was
        delivered by then, so these are the n latest dates from the first such drop.
        """
        from digiscore.operators.snapshot import valid_customer_rows

        n = n or self.settings.model.training_partitions
        if n < 1:
            raise ValueError("the training window needs at least one partition")
        src = source or self.raw
        first = valid_customer_rows(src.slice("customers", None, day)).agg(F.min("ingest_date")).first()[0]
        if first is None:
            raise EmptyInputError(f"no customer drops up to {day}")
        return _dates(first, day)[-n:]

    def train(self, day: str, n: int | None = None, source=None):
        """Fit the model on the latest feature partitions up to ``day``; save it and its report."""
        from digiscore.plans.training import fit_points, save_model, training_points

        dates = self.training_dates(day, n, source)
        if not dates:
            raise EmptyInputError(f"no feature partitions up to {day}")
        points = training_points(self.feature_rows(dates, source), self.settings.weights)
        result = fit_points(points, len(dates), self.settings.model)
        save_model(result, self.warehouse.model_path(day), self.spark)
        return result

    def train_many(self, days: Sequence[str], source=None) -> dict[str, object]:
        """Fit and save the models of many dates; each is the one that ``train`` gives for its date.

        The feature rows of all windows are read once and reduced to different
        points with counts per date, from which every fit takes its own window.
        No fit depends on another, so a few run at a time.
        """
        from digiscore.plans.training import dated_points, fit_points, save_model, window_points

        windows = {d: self.training_dates(d, source=source) for d in days}
        history = self.feature_rows(sorted({x for w in windows.values() for x in w}), source)
        points = dated_points(history, self.settings.weights).persist()

        def fit(day: str):
            result = fit_points(window_points(points, windows[day]), len(windows[day]), self.settings.model)
            save_model(result, self.warehouse.model_path(day), self.spark)
            return result

        try:
            points.count()
            with ThreadPoolExecutor(max_workers=FITS_AT_A_TIME) as pool:
                return dict(zip(days, pool.map(fit, days)))
        finally:
            points.unpersist()

    # ---- segments -------------------------------------------------------
    def assign_segments(self, day: str) -> DataFrame:
        """Label the day's features with the model saved for ``day``, apply hysteresis, publish."""
        from digiscore.operators.segments import apply_hysteresis
        from digiscore.plans.training import load_model, predict

        feats = self.warehouse.features.read_day(day)
        if feats is None:
            raise EmptyInputError(f"no features for {day}")
        require_rows(feats, f"features of {day}")
        scores = self.warehouse.cdi_daily.read_day(day)
        if scores is None:
            raise EmptyInputError(f"no scores for {day}")
        model = load_model(self.warehouse.model_path(day))
        labelled = predict(model, feats, ["customer_id"] + [c for c in feats.columns if c != "customer_id"])
        today = labelled.join(scores.select("customer_id", "cdi"), "customer_id", "left").select(
            "customer_id", F.coalesce("cdi", F.lit(0)).alias("cdi"), F.col("segment").alias("label")
        )
        yesterday = self.warehouse.segments.read_day(self.previous(day))
        published = apply_hysteresis(today, yesterday, self.settings.monitor.hysteresis_delta)
        table = self.warehouse.segments
        table.write(published, day)
        return table.read_day(day)

    # ---- metrics --------------------------------------------------------
    def daily_metrics(self, day: str) -> DataFrame:
        """Metric rows of ``day`` over the published segments, replacing an earlier run's rows."""
        from digiscore.plans.history import metrics_for, published_pair, write_metrics

        segs = published_pair(self.warehouse.segments, day)
        require_rows(segs.where(F.col("dt") == day), f"segments of {day}")
        return write_metrics(self.warehouse.metrics, metrics_for(segs, [day], self.settings.monitor), [day])

    # ---- whole day ------------------------------------------------------
    def run_day(self, day: str) -> DataFrame:
        """Curate, build features, score, train, assign and measure one date, each stage reading the last."""
        self.curate_day(day)
        self.curate_missing(day)
        curated = self.curated()
        self.build_features(day, source=curated)
        self.score(day)
        self.train(day, source=curated)
        self.assign_segments(day)
        return self.daily_metrics(day)


def _dates(first: str, last: str) -> list[str]:
    from digiscore.config import date_range

    return date_range(first, last)


def report_job(spark: SparkSession, raw_root: str) -> DailyJob:
    """The daily job for reports: finished partitions count only while the raw input is unchanged."""
    return DailyJob(spark, raw_root, snapshot_workspace(spark, raw_root))
