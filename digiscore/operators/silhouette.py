"""Mean Euclidean silhouette of labelled points, without materialising pairs.

For each point, a is the mean distance to the other points of its label and b
the smallest mean distance to the points of another label; s = (b - a) /
max(a, b), 0 for a point alone in its label or when both are 0. The result is
the mean of s, or -1.0 with a single label.

Identical points are merged first (with a weight), then the distinct points are
dealt by hash into chunks of about equal size and sent to the executors as
probes; every task streams its partition of points through numpy, in blocks that
fit into a core's cache, and returns only one distance sum per probe and label.
All chunks together give the exact value, which takes work in the square of the
distinct points.

A caller that names an error stops as soon as the mean is known that well. Points
that stand for many rows are scored first. With one chunk they then stand for all
points: the distances to them give every point a rough score. Scored probes tell how far the rough scores are off on average, which
varies much less than the scores do, so a few chunks are enough even for a mean near 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Probes of one job: for the exact value, and for an estimate, which may need no more.
EXACT_CHUNK, ESTIMATE_CHUNK = 65_536, 4_096
#: Most distance sums (probes times labels) that one chunk returns.
MAX_SUMS = 1_000_000
_BLOCK = 256


@dataclass(frozen=True)
class SilhouetteResult:
    rows: int
    clusters: int
    silhouette: float
    probe_rows: int


def _sums_by_label(probes: np.ndarray, x: np.ndarray, share: np.ndarray) -> np.ndarray:
    """probes x labels matrix of distance sums to the points ``x``; ``share`` has each one's weight in its label's column."""
    # |p - x|^2 as one product: (p, |p|^2, 1) times (-2x, 1, |x|^2).
    left = np.column_stack([probes, (probes**2).sum(1), np.ones(len(probes))])
    right = np.column_stack([-2 * x, np.ones(len(x)), (x**2).sum(1)]).T.copy()
    sums, room = np.zeros((len(probes), share.shape[1])), np.empty((_BLOCK, _BLOCK))
    for low in range(0, len(x), _BLOCK):
        own, weights = right[:, low : low + _BLOCK], share[low : low + _BLOCK]
        for at in range(0, len(probes), _BLOCK):
            some = left[at : at + _BLOCK]
            d = np.matmul(some, own, out=room[: len(some), : own.shape[1]])
            sums[at : at + _BLOCK] += np.sqrt(np.abs(d, out=d), out=d) @ weights
    return sums


def _shares(points: pd.DataFrame, labels: list[int]) -> np.ndarray:
    share = np.zeros((len(points), len(labels)))
    share[np.arange(len(points)), np.searchsorted(labels, points["label"].to_numpy())] = points["w"].to_numpy()
    return share


def _distance_sums(weighted: DataFrame, features: list[str], probes: np.ndarray, labels: list[int]) -> np.ndarray:
    """probes x labels matrix of weighted distance sums from each probe to each label's points."""
    bc = weighted.sparkSession.sparkContext.broadcast(probes)
    n_probe, n_label = probes.shape[0], len(labels)

    def per_partition(batches):
        sums = np.zeros((n_probe, n_label))
        for pdf in batches:
            sums += _sums_by_label(bc.value, pdf[features].to_numpy(dtype=np.float64), _shares(pdf, labels))
        if sums.any():
            places = np.arange(sums.size, dtype=np.int64)
            yield pd.DataFrame({"probe": places // n_label, "label_idx": places % n_label, "dsum": sums.ravel()})

    sums = (
        weighted.mapInPandas(per_partition, "probe long, label_idx long, dsum double")
        .groupBy("probe", "label_idx")
        .agg(F.sum("dsum").alias("dsum"))
        .toPandas()
    )
    bc.unpersist()
    out = np.zeros((n_probe, n_label))
    out[sums["probe"], sums["label_idx"]] = sums["dsum"]
    return out


def _scores(dsum: np.ndarray, probe_labels: np.ndarray, labels: list[int], sizes: np.ndarray) -> np.ndarray:
    idx = {lab: i for i, lab in enumerate(labels)}
    own = np.array([idx[int(x)] for x in probe_labels], dtype=int)
    rows = np.arange(dsum.shape[0])
    n_own = sizes[own]
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(n_own > 1, dsum[rows, own] / np.maximum(n_own - 1, 1), 0.0)
        means = np.where(sizes > 0, dsum / sizes, np.inf)
        means[rows, own] = np.inf
        b = means.min(axis=1)
        top = np.maximum(a, b)
        s = np.where((n_own > 1) & (top > 0) & np.isfinite(b), (b - a) / np.where(top > 0, top, 1.0), 0.0)
    return s


def _rough_scores(points: pd.DataFrame, sample: pd.DataFrame, features: list[str], labels: list[int]) -> np.ndarray:
    """Scores of ``points`` as if those of ``sample`` were all there are."""
    share = _shares(sample, labels)
    sums = _sums_by_label(points[features].to_numpy(dtype=np.float64), sample[features].to_numpy(dtype=np.float64), share)
    return _scores(sums, points["label"].to_numpy(), labels, share.sum(0))


def _rough_total(weighted: DataFrame, sample: pd.DataFrame, features: list[str], labels: list[int]) -> float:
    """Sum of the rough scores of all rows that ``weighted`` stands for."""
    bc = weighted.sparkSession.sparkContext.broadcast(sample)

    def per_partition(batches):
        for pdf in batches:
            yield pd.DataFrame({"s": [_rough_scores(pdf, bc.value, features, labels) @ pdf["w"].to_numpy(dtype=np.float64)]})

    total = weighted.mapInPandas(per_partition, "s double").agg(F.sum("s")).first()[0]
    bc.unpersist()
    return total or 0.0


def silhouette(
    points: DataFrame,
    features: list[str],
    label: str,
    error: float | None = None,
    chunk: int | None = None,
    weight: str | None = None,
    absolute_error: float | None = None,
) -> SilhouetteResult:
    """Silhouette of ``points`` (feature columns and an integer label; ``weight`` counts repeated points).

    Exact by default. With ``error`` the chunks, each a random sample of the
    distinct points, are scored until three standard errors of the estimated mean are
    within that share of it, with ``absolute_error`` until five are within that
    number, or until all are; ``probe_rows`` says how many rows were.
    """
    chunk = chunk or (EXACT_CHUNK if error is None and absolute_error is None else ESTIMATE_CHUNK)
    cols = [F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)]
    names = [f"f{i}" for i in range(len(features))]
    base = points.select(*cols, F.col(label).cast("long").alias("label"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("w"))
    # Little data but much work: a fixed number of partitions, or adaptive execution would leave it to one task.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = base.groupBy(*names, "label").agg(F.sum("w").alias("w")).repartition(tasks).persist()
    try:
        per_label = weighted.groupBy("label").agg(F.sum("w").alias("n"), F.count("*").alias("points")).orderBy("label").collect()
        labels = [int(r["label"]) for r in per_label]
        sizes = np.array([float(r["n"]) for r in per_label])
        rows = int(sizes.sum())
        if len(labels) < 2:
            return SilhouetteResult(rows, len(labels), -1.0, rows)
        chunk = max(1, min(chunk, MAX_SUMS // len(labels)))
        parts = -(-sum(r["points"] for r in per_label) // chunk)
        hashed = F.pmod(F.xxhash64(*names, "label"), F.lit(parts))

        def scored(which) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
            probes = weighted.where(which).toPandas()
            sums = _distance_sums(weighted, names, probes[names].to_numpy(dtype=np.float64), labels)
            return probes, _scores(sums, probes["label"].to_numpy(), labels, sizes), probes["w"].to_numpy(dtype=np.float64)

        if parts == 1 or (error is None and absolute_error is None):
            total = sum(float(s @ w) for _, s, w in (scored(hashed == part) for part in range(parts)))
            return SilhouetteResult(rows, len(labels), total / rows, rows)

        # Fewer points than a chunk holds can each stand for more rows than this. They are scored in any case.
        heavy = F.col("w") > rows / chunk
        sample, s, w = scored(heavy)
        total, seen = float(s @ w), int(w.sum())
        light = rows - seen
        some = weighted.where(~heavy & (hashed == 0)).toPandas()
        some["w"] *= light / max(some["w"].sum(), 1)
        sample = pd.concat([sample, some])
        rough_total = total + _rough_total(weighted.where(~heavy), sample, names, labels)
        off, weights = np.empty(0), np.empty(0)
        for part in [*range(1, parts), 0]:  # the sample comes last: it is nearer to its own points than to others
            probes, s, w = scored(~heavy & (hashed == part))
            total, seen = total + float(s @ w), seen + int(w.sum())
            if seen == rows:
                break
            if probes.empty:
                continue
            off, weights = np.append(off, s - _rough_scores(probes, sample, names, labels)), np.append(weights, w)
            mean_off = np.average(off, weights=weights)
            spread = np.sqrt((weights**2 * (off - mean_off) ** 2).sum()) / weights.sum() * light / rows
            mean = float(rough_total + light * mean_off) / rows
            if (error is not None and 3 * spread <= error * abs(mean)) or (absolute_error is not None and 5 * spread <= absolute_error):
                return SilhouetteResult(rows, len(labels), mean, seen)
        return SilhouetteResult(rows, len(labels), total / rows, rows)
    finally:
        weighted.unpersist()
