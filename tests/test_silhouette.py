"""Silhouette: a hand case, single label, chunked exact path and the estimate against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from digiscore.operators.silhouette import silhouette


def brute(x: np.ndarray, lab: np.ndarray) -> float:
    labels = sorted(set(lab.tolist()))
    if len(labels) < 2:
        return -1.0
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        n_own = own.sum()
        if n_own == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, lab == m].mean() for m in labels if m != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def _df(spark, x, lab):
    rows = [(f"k{i}", *map(float, x[i]), int(lab[i])) for i in range(len(x))]
    cols = ", ".join(f"x{j} double" for j in range(x.shape[1]))
    return spark.createDataFrame(rows, f"key string, {cols}, label int")


def test_hand_case(spark):
    x = np.array([[0.0], [1.0], [4.0], [5.0]])
    r = silhouette(_df(spark, x, np.array([0, 0, 1, 1])), ["x0"], "label")
    assert r.silhouette == pytest.approx(0.746032, abs=1e-6)
    assert (r.rows, r.clusters, r.probe_rows) == (4, 2, 4)


def test_single_label(spark):
    x = np.array([[0.0], [1.0]])
    assert silhouette(_df(spark, x, np.array([3, 3])), ["x0"], "label").silhouette == -1.0


def test_exact_in_chunks_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(300, 3)), 1)  # rounding makes repeated points
    lab = rng.integers(0, 3, size=300)
    r = silhouette(_df(spark, x, lab), ["x0", "x1", "x2"], "label", chunk=64)
    assert r.silhouette == pytest.approx(brute(x, lab), abs=1e-9)


def test_estimate_within_five_percent(spark):
    rng = np.random.default_rng(2)
    centres = np.array([[0, 0], [4, 0], [0, 4]])
    lab = rng.integers(0, 3, size=1500)
    x = centres[lab] + rng.normal(size=(1500, 2))
    exact = brute(x, lab)
    r = silhouette(_df(spark, x, lab), ["x0", "x1"], "label", error=0.05, chunk=200)
    assert 200 <= r.probe_rows <= 1500
    assert abs(r.silhouette - exact) <= 0.05 * abs(exact)


def test_estimate_of_a_small_mean_needs_few_points(spark):
    rng = np.random.default_rng(3)
    lab = rng.integers(0, 2, size=6000)
    x = rng.normal(size=(6000, 2)) + 0.8 * lab[:, None]
    exact = brute(x, lab)
    r = silhouette(_df(spark, x, lab), ["x0", "x1"], "label", error=0.05, chunk=300)
    assert abs(r.silhouette - exact) <= 0.05 * abs(exact)
    assert r.probe_rows < 1500
