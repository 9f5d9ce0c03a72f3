"""Laws of the fitted-model reports, which have no exact expected rows."""

from __future__ import annotations

import numpy as np
import pytest

from digiscore.plans import model_reports as mr


@pytest.fixture(scope="module")
def training_rows(spark, sf001):
    return mr.training_set(spark, sf001).count()


def test_components_laws(spark, sf001):
    rows = mr.pca_components(spark, sf001).orderBy("component").collect()
    assert [r["component"] for r in rows] == [1, 2, 3, 4, 5, 6]
    load = np.array([r["loadings"] for r in rows])
    np.testing.assert_allclose(load @ load.T, np.eye(6), atol=1e-9)
    ratios = [r["explained_variance_ratio"] for r in rows]
    assert all(a >= b - 1e-12 for a, b in zip(ratios, ratios[1:])) and sum(ratios) <= 1 + 1e-9


def test_projection_norm_bounded(spark, sf001):
    proj = {r["customer_id"]: r for r in mr.pca_projection_day(spark, sf001).collect()}
    assert len(proj) == mr.predict_nearest_centroid(spark, sf001).count()
    for r in proj.values():
        assert len(r["coords"]) == 6
        assert r["sq_norm"] == pytest.approx(sum(c * c for c in r["coords"]))


def test_kmeans_and_renumbering_laws(spark, sf001, training_rows):
    clusters = mr.fit_kmeans(spark, sf001).collect()
    assert len(clusters) == 4 and sum(r["rows"] for r in clusters) == training_rows
    segs = mr.cluster_renumber_by_score(spark, sf001).orderBy("segment").collect()
    assert [r["segment"] for r in segs] == [0, 1, 2, 3]
    means = [r["mean_cdi"] for r in segs]
    assert means == sorted(means) and sum(r["rows"] for r in segs) == training_rows


def test_training_report(spark, sf001, training_rows):
    r = mr.train_segment_model(spark, sf001).first()
    assert (r["k"], r["partitions"], r["training_rows"]) == (4, 90, training_rows)
    assert -1.0 <= r["silhouette"] <= 1.0


def test_reloaded_model_labels_the_same(spark, sf001):
    rows = mr.model_save_reload(spark, sf001).collect()
    assert rows and all(r["label_before"] == r["label_after"] for r in rows)
    assert {r["label_before"] for r in rows} <= {0, 1, 2, 3}


def test_estimate_is_exact_on_small_days(spark, sf001):
    est = mr.silhouette_estimate(spark, sf001).first()
    exact = mr.silhouette_exact(spark, sf001).first()
    assert est["probe_rows"] == est["rows"] == exact["rows"]
    assert est["silhouette"] == pytest.approx(exact["silhouette"], abs=1e-12)
