"""The segment model: zero-fill, standardise, project on principal components, cluster.

* Moments (mean and population standard deviation of each input) and the
  covariance of the standardised inputs are single-pass aggregates; only the
  7 x 7 matrix reaches the Spark driver, where its eigenvectors are taken.
* K-Means is MLlib's distributed K-Means on the projected points.
* Clusters are renumbered by ascending mean score of their training rows (then
  by centroid) so segment numbers stay comparable between daily refits.
* The fitted model is an MLlib ``PipelineModel`` (SQL transformers for the
  scaling, projection and renumbering around the K-Means model), saved and
  reloaded with MLlib's own persistence.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from digiscore.config import MODEL_INPUTS, ModelConfig
from digiscore.functions.columns import zero_fill


class ModelInputError(ValueError):
    """Training rows that cannot produce a model."""


def model_inputs(features: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus the seven inputs as doubles, null and NaN as 0.0."""
    return features.select(*keys, *[zero_fill(c).alias(c) for c in MODEL_INPUTS])


@dataclass(frozen=True)
class Moments:
    means: tuple[float, ...]
    stddevs: tuple[float, ...]
    rows: int

    def scale(self, i: int) -> float:
        """Divisor of input i: its standard deviation, 1 when it is constant."""
        s = self.stddevs[i]
        return s if s > 0 else 1.0


def input_moments(inputs: DataFrame) -> Moments:
    """Mean and population standard deviation of each input; an infinite input is an error."""
    return _moments(inputs.agg(*_moment_columns()).first())


def moments_and_covariance(inputs: DataFrame) -> tuple[Moments, np.ndarray]:
    """``input_moments`` and the population covariance of the standardised inputs, 7 x 7, in one pass."""
    n = len(MODEL_INPUTS)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    r = inputs.agg(*_moment_columns(), *[F.covar_pop(MODEL_INPUTS[i], MODEL_INPUTS[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    m = _moments(r)
    cov = np.zeros((n, n))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = float(r[f"c{i}_{j}"]) / (m.scale(i) * m.scale(j))
    return m, cov


def _moment_columns() -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in MODEL_INPUTS:
        aggs += [
            F.avg(c).alias(f"m_{c}"),
            F.stddev_pop(c).alias(f"s_{c}"),
            F.sum(F.when(F.abs(F.col(c)) == float("inf"), 1).otherwise(0)).alias(f"i_{c}"),
        ]
    return aggs


def _moments(r: Row) -> Moments:
    bad = [c for c in MODEL_INPUTS if (r[f"i_{c}"] or 0) > 0]
    if bad:
        raise ModelInputError(f"infinite model inputs in {bad}")
    if not r["rows"]:
        raise ModelInputError("no training rows")
    return Moments(
        tuple(float(r[f"m_{c}"]) for c in MODEL_INPUTS),
        tuple(float(r[f"s_{c}"] or 0.0) for c in MODEL_INPUTS),
        int(r["rows"]),
    )


def standardized(inputs: DataFrame, m: Moments, keys: list[str]) -> DataFrame:
    """Keys plus each input centred on its mean and divided by its deviation (1 when constant)."""
    return inputs.select(
        *keys,
        *[((F.col(c) - F.lit(m.means[i])) / F.lit(m.scale(i))).alias(c) for i, c in enumerate(MODEL_INPUTS)],
    )


def covariance(std_inputs: DataFrame) -> np.ndarray:
    """Population covariance (mean of products) of the standardised inputs, 7 x 7."""
    n = len(MODEL_INPUTS)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    r = std_inputs.agg(*[F.avg(F.col(MODEL_INPUTS[i]) * F.col(MODEL_INPUTS[j])).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((n, n))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = float(r[f"c{i}_{j}"] or 0.0)
    return cov


def point_moments(points: DataFrame) -> tuple[Moments, np.ndarray]:
    """Moments of the inputs and covariance of the standardised inputs over points that count ``n`` times each."""
    total = F.sum("n").alias("rows")
    infinite = [F.count_if(F.abs(F.col(c)) == float("inf")).alias(f"i_{c}") for c in MODEL_INPUTS]
    r = points.agg(total, *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"m_{c}") for c in MODEL_INPUTS], *infinite).first()
    bad = [c for c in MODEL_INPUTS if r[f"i_{c}"]]
    if bad:
        raise ModelInputError(f"infinite model inputs in {bad}")
    if not r["rows"]:
        raise ModelInputError("no training rows")
    means = [r[f"m_{c}"] for c in MODEL_INPUTS]
    centred = [F.col(c) - F.lit(m) for c, m in zip(MODEL_INPUTS, means)]
    pairs = [(i, j) for i in range(len(means)) for j in range(i, len(means))]
    products = points.agg(*[F.sum(centred[i] * centred[j] * F.col("n")) / F.sum("n") for i, j in pairs]).first()
    cov = np.zeros((len(means), len(means)))
    for (i, j), value in zip(pairs, products):
        cov[i, j] = cov[j, i] = value
    m = Moments(tuple(means), tuple(np.sqrt(np.diag(cov)).tolist()), int(r["rows"]))
    scales = np.array([m.scale(i) for i in range(len(means))])
    return m, cov / np.outer(scales, scales)


@dataclass(frozen=True)
class Components:
    loadings: np.ndarray  # components x inputs, unit rows
    ratios: np.ndarray


def principal_components(cov: np.ndarray, k: int) -> Components:
    """The k leading unit eigenvectors of the covariance matrix, largest eigenvalue first.

    Each vector's sign makes its largest-magnitude entry positive.
    """
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    load = vecs[:, :k].T.copy()
    for row in load:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    total = vals.sum()
    ratios = vals[:k] / total if total > 0 else np.zeros(k)
    return Components(load, ratios)


def _num(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def projection_sql(m: Moments, comps: Components) -> str:
    """SQL of the scaling and projection stage: adds pc_1..pc_k to the input rows."""
    std = []
    for i, c in enumerate(MODEL_INPUTS):
        filled = f"CASE WHEN `{c}` IS NULL OR isnan(CAST(`{c}` AS DOUBLE)) THEN 0.0D ELSE CAST(`{c}` AS DOUBLE) END"
        std.append(f"(({filled}) - {_num(m.means[i])}) / {_num(m.scale(i))}")
    pcs = []
    for j, row in enumerate(comps.loadings):
        terms = " + ".join(f"({s}) * {_num(w)}" for s, w in zip(std, row))
        pcs.append(f"{terms} AS pc_{j + 1}")
    return "SELECT *, " + ", ".join(pcs) + " FROM __THIS__"


def project(std_inputs: DataFrame, comps: Components, keys: list[str]) -> DataFrame:
    """Keys plus pc_1..pc_k: dot products of the standardised inputs with the loadings."""
    pcs = []
    for j, row in enumerate(comps.loadings):
        terms = [F.col(c) * F.lit(float(w)) for c, w in zip(MODEL_INPUTS, row)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        pcs.append(total.alias(f"pc_{j + 1}"))
    return std_inputs.select(*keys, *pcs)


def pc_names(k: int) -> list[str]:
    return [f"pc_{j + 1}" for j in range(k)]


def fit_kmeans(points: DataFrame, k: int, cfg: ModelConfig, weight: str | None = None) -> KMeansModel:
    """MLlib K-Means on the pc_* columns (k-means|| start, seeded); ``weight`` counts points merged before.

    Identical points are merged into one weighted point first: the weighted
    objective is the same sum of squared distances, and daily feature history
    repeats most points (an unchanged customer gives the same point every day).
    """
    cols = pc_names(cfg.components)
    if weight:
        weighted = points.select(*cols, F.col(weight).cast("double").alias("weight"))
    else:
        # Every iteration passes over these points: a fixed number of partitions keeps adaptive execution from merging them.
        tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        weighted = points.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("weight")).repartition(tasks)
    vec = VectorAssembler(inputCols=cols, outputCol="pc_vector").transform(weighted).select("pc_vector", "weight").persist()
    try:
        n = vec.limit(k).count()
        if n < k:
            raise ModelInputError(f"{n} distinct training rows; at least {k} are needed for {k} clusters")
        km = KMeans(
            k=k,
            seed=cfg.seed,
            featuresCol="pc_vector",
            predictionCol="cluster",
            weightCol="weight",
            maxIter=cfg.max_iter,
            tol=cfg.tol,
        )
        model = km.fit(vec)
    finally:
        vec.unpersist()
    if len(model.clusterCenters()) < k:
        raise ModelInputError(f"K-Means found only {len(model.clusterCenters())} clusters")
    return model


def renumber_sql(mapping: dict[int, int]) -> str:
    cases = " ".join(f"WHEN {c} THEN {s}" for c, s in sorted(mapping.items()))
    return f"SELECT *, CAST(CASE cluster {cases} END AS INT) AS segment FROM __THIS__"


def build_pipeline(m: Moments, comps: Components, kmeans: KMeansModel, mapping: dict[int, int]) -> PipelineModel:
    k = comps.loadings.shape[0]
    return PipelineModel(
        stages=[
            SQLTransformer(statement=projection_sql(m, comps)),
            VectorAssembler(inputCols=pc_names(k), outputCol="pc_vector"),
            kmeans,
            SQLTransformer(statement=renumber_sql(mapping)),
        ]
    )


def centers_of(kmeans: KMeansModel) -> list[list[float]]:
    return [list(map(float, c)) for c in kmeans.clusterCenters()]


def score_order(cluster_stats: list[tuple[int, float, int]], centers: list[list[float]]) -> dict[int, int]:
    """Cluster -> segment: ascending mean score, then centroid coordinates compared in turn."""
    ranked = sorted(cluster_stats, key=lambda t: (t[1], centers[t[0]]))
    return {cluster: seg for seg, (cluster, _, _) in enumerate(ranked)}


def save(model: PipelineModel, path: str, report: dict, spark) -> None:
    from digiscore.sources.tables import write_text

    model.write().overwrite().save(f"{path}/pipeline")
    write_text(spark, f"{path}/metrics.json", json.dumps(report))


def load(path: str, session=None) -> PipelineModel:
    """Reload a saved model, optionally through another Spark session."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(f"{path}/pipeline")


__all__ = [
    "Components",
    "ModelInputError",
    "Moments",
    "build_pipeline",
    "centers_of",
    "covariance",
    "fit_kmeans",
    "input_moments",
    "load",
    "model_inputs",
    "moments_and_covariance",
    "pc_names",
    "point_moments",
    "principal_components",
    "project",
    "projection_sql",
    "renumber_sql",
    "save",
    "score_order",
    "standardized",
]
