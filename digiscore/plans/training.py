"""Training of the daily segment model and its use for assigning segments."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digiscore.config import MODEL_INPUTS, ModelConfig, ScoreWeights, date_range
from digiscore.functions.scoring import with_score
from digiscore.operators import model as mdl
from digiscore.operators.silhouette import silhouette
from digiscore.operators.snapshot import snapshot_sizes
from digiscore.sources.tables import read_text

_POINT = ("cdi", *MODEL_INPUTS)


def dated_points(features: DataFrame, weights: ScoreWeights = ScoreWeights()) -> DataFrame:
    """The different points of feature rows, each with the number of its rows on every date.

    One row per score and model inputs, with ``days``, an array of (dt, n). An
    unchanged customer gives the same point every day, so these are far fewer
    than the rows, and any window of dates can be added up from them.
    """
    rows = mdl.model_inputs(with_score(features, weights), ["dt", "cdi"])
    daily = rows.groupBy("dt", *_POINT).agg(F.count("*").alias("n"))
    return daily.groupBy(*_POINT).agg(F.collect_list(F.struct("dt", "n")).alias("days"))


def window_points(points: DataFrame, dates: Sequence[str]) -> DataFrame:
    """The points of some dates, each with the number ``n`` of its rows on them."""
    first, last = min(dates), max(dates)
    inside = F.filter("days", lambda d: d.dt.between(first, last))
    n = F.aggregate(inside, F.lit(0).cast("long"), lambda total, d: total + d.n)
    return points.select(*_POINT, n.alias("n")).where("n > 0")


def training_window(customers: DataFrame, run_date: str, n: int, first_date: str) -> DataFrame:
    """The n latest dates up to run_date whose snapshot has rows: dt, rows (partitions, not days)."""
    if n < 1:
        raise ValueError("the training window needs at least one partition")
    sizes = snapshot_sizes(customers, date_range(first_date, run_date)).where(F.col("rows") > 0)
    return sizes.orderBy(F.col("dt").desc()).limit(n)


@dataclass
class FitResult:
    moments: mdl.Moments
    components: mdl.Components
    centers: list[list[float]]
    mapping: dict[int, int]
    cluster_rows: dict[int, int]
    cluster_mean_cdi: dict[int, float]
    training_rows: int
    partitions: int
    silhouette: float
    silhouette_probes: int
    silhouette_error: float | None
    pipeline: PipelineModel

    def report(self) -> dict:
        return {
            "silhouette": self.silhouette,
            "k": len(self.centers),
            "partitions": self.partitions,
            "training_rows": self.training_rows,
            "silhouette_probes": self.silhouette_probes,
            "silhouette_error": self.silhouette_error,
            "means": list(self.moments.means),
            "stddevs": list(self.moments.stddevs),
            "loadings": self.components.loadings.tolist(),
            "explained_variance_ratio": self.components.ratios.tolist(),
            "centers": self.centers,
            "cluster_to_segment": {str(k): v for k, v in self.mapping.items()},
        }


def training_points(features: DataFrame, weights: ScoreWeights = ScoreWeights()) -> DataFrame:
    """The different points of feature rows, each with the number ``n`` of its rows."""
    rows = mdl.model_inputs(with_score(features, weights), ["cdi"])
    return rows.groupBy(*_POINT).agg(F.count("*").alias("n"))


def fit_segment_model(features: DataFrame, cfg: ModelConfig = ModelConfig(), weights: ScoreWeights = ScoreWeights()) -> FitResult:
    """Fit scaling, components and clusters on feature rows (dt, customer_id and the features)."""
    partitions = features.select("dt").distinct().count()
    return fit_points(training_points(features, weights), partitions, cfg)


def fit_points(points: DataFrame, partitions: int, cfg: ModelConfig = ModelConfig()) -> FitResult:
    """Fit the model on different points that count ``n`` times each, taken from ``partitions`` dates."""
    # A fixed place for every point makes a seeded fit repeatable, and keeps all tasks busy.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = points.select(*_POINT, "n").repartition(tasks, *MODEL_INPUTS).sortWithinPartitions(*_POINT).persist()
    try:
        moments, cov = mdl.point_moments(points)
        comps = mdl.principal_components(cov, cfg.components)
        keys, pcs = ["cdi", "n"], mdl.pc_names(cfg.components)
        pts = mdl.project(mdl.standardized(points, moments, keys), comps, keys)
        km = mdl.fit_kmeans(pts, cfg.clusters, cfg, weight="n")
        assigned = km.transform(VectorAssembler(inputCols=pcs, outputCol="pc_vector").transform(pts)).drop("pc_vector")
        mean_cdi = F.sum(F.col("cdi") * F.col("n")) / F.sum(F.when(F.col("cdi").isNotNull(), F.col("n")))
        stats = assigned.groupBy("cluster").agg(F.coalesce(mean_cdi, F.lit(0.0)).alias("mean_cdi"), F.sum("n").alias("rows")).collect()
        centers = mdl.centers_of(km)
        mapping = mdl.score_order([(int(r["cluster"]), float(r["mean_cdi"]), int(r["rows"])) for r in stats], centers)
        sil = silhouette(assigned, pcs, "cluster", error=cfg.silhouette_error, weight="n", absolute_error=cfg.silhouette_tolerance)
        return FitResult(
            moments=moments,
            components=comps,
            centers=centers,
            mapping=mapping,
            cluster_rows={int(r["cluster"]): int(r["rows"]) for r in stats},
            cluster_mean_cdi={int(r["cluster"]): float(r["mean_cdi"]) for r in stats},
            training_rows=moments.rows,
            partitions=partitions,
            silhouette=sil.silhouette,
            silhouette_probes=sil.probe_rows,
            silhouette_error=cfg.silhouette_error,
            pipeline=mdl.build_pipeline(moments, comps, km, mapping),
        )
    finally:
        points.unpersist()


def save_model(result: FitResult, path: str, spark) -> None:
    mdl.save(result.pipeline, path, result.report(), spark)


def load_model(path: str, session=None) -> PipelineModel:
    return mdl.load(path, session)


def load_report(path: str, spark) -> dict:
    return json.loads(read_text(spark, f"{path}/metrics.json"))


def predict(model: PipelineModel, features: DataFrame, keep: list[str]) -> DataFrame:
    """Label feature rows with a fitted pipeline: keep columns plus segment."""
    filled = features.select(*keep, *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS if c not in keep])
    return model.transform(filled).select(*keep, "segment")
