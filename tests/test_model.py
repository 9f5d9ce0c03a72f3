"""Model steps: scaling, components against numpy, planted clusters, and input errors."""

from __future__ import annotations

import numpy as np
import pytest

from digiscore.config import MODEL_INPUTS, ModelConfig
from digiscore.operators import model as mdl
from digiscore.plans.training import fit_segment_model, load_model, predict, save_model

SCHEMA = "dt string, customer_id string, " + ", ".join(f"{c} double" for c in MODEL_INPUTS)


def _inputs(spark, x):
    rows = [("d", f"C{i}", *map(float, x[i])) for i in range(len(x))]
    return spark.createDataFrame(rows, SCHEMA)


def test_standardize_one_and_three(spark):
    x = np.zeros((2, 7))
    x[:, 0] = [1.0, 3.0]
    df = _inputs(spark, x)
    m = mdl.input_moments(df)
    out = sorted(r[MODEL_INPUTS[0]] for r in mdl.standardized(df, m, ["customer_id"]).collect())
    assert out == [-1.0, 1.0]
    assert m.scale(1) == 1.0  # constant input keeps divisor 1


def test_components_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 7)) @ rng.normal(size=(7, 7))
    df = _inputs(spark, x)
    m = mdl.input_moments(df)
    cov = mdl.covariance(mdl.standardized(df, m, ["customer_id"]))
    xs = (x - x.mean(0)) / x.std(0)
    np.testing.assert_allclose(cov, xs.T @ xs / len(xs), atol=1e-9)
    comps = mdl.principal_components(cov, 6)
    vals, vecs = np.linalg.eigh(xs.T @ xs / len(xs))
    ref = vecs[:, np.argsort(vals)[::-1][:6]].T
    for got, want in zip(comps.loadings, ref):
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-6
    assert np.all(np.diff(comps.ratios) <= 1e-12) and comps.ratios.sum() <= 1 + 1e-12


def test_infinite_input_fails(spark):
    x = np.zeros((4, 7))
    x[0, 6] = np.inf
    with pytest.raises(mdl.ModelInputError):
        mdl.input_moments(_inputs(spark, x))


def _features(spark, x):
    cols = [
        ("customer_id", "string"),
        ("has_robo_advice", "string"),
        ("robo_advice_flag", "double"),
        ("trades_total_90d", "bigint"),
        ("trades_digital_90d", "bigint"),
        ("avg_notional_90d", "double"),
        ("pct_trades_digital_90d", "double"),
        ("app_logins_30d", "bigint"),
        ("webinars_90d", "bigint"),
        ("e_statement_flag", "double"),
        ("tickets_resolved_digital_90d", "bigint"),
        ("tickets_total_90d", "bigint"),
        ("pct_tickets_resolved_digital_90d", "double"),
        ("asof_date", "string"),
        ("dt", "string"),
    ]
    rows = []
    for i, v in enumerate(x):
        p, logins, e, robo, web, svc, notional = (float(z) for z in v)
        rows.append((f"C{i:04d}", "0", robo, 1, 1, notional, p, int(logins), int(web), e, 1, 1, svc, "d", "d"))
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in cols))


def test_planted_clusters_recovered_and_model_round_trips(spark, scratch_dir):
    rng = np.random.default_rng(4)
    # Four made-up customer groups, far apart in every input.
    centres = np.array(
        [
            [0.0, 0, 0, 0, 0, 0.0, 100.0],
            [1.0, 60, 1, 1, 8, 1.0, 100.0],
            [0.0, 60, 0, 1, 0, 0.0, 90000.0],
            [1.0, 0, 1, 0, 8, 1.0, 90000.0],
        ]
    )
    truth = np.repeat(np.arange(4), 50)
    x = centres[truth].copy()
    x[:, 6] += rng.normal(scale=10.0, size=len(x))
    feats = _features(spark, x)
    r = fit_segment_model(feats, ModelConfig())
    assert r.training_rows == 200 and sorted(r.cluster_rows.values()) == [50, 50, 50, 50]
    labels = {row["customer_id"]: row["segment"] for row in predict(r.pipeline, feats, ["customer_id"]).collect()}
    pairs = {(int(truth[i]), labels[f"C{i:04d}"]) for i in range(len(x))}
    assert len(pairs) == 4  # one segment per planted group
    means = [r.cluster_mean_cdi[c] for c, _ in sorted(r.mapping.items(), key=lambda kv: kv[1])]
    assert means == sorted(means)
    assert r.silhouette > 0.9
    save_model(r, f"{scratch_dir}/model", spark)
    again = {row["customer_id"]: row["segment"] for row in predict(load_model(f"{scratch_dir}/model"), feats, ["customer_id"]).collect()}
    assert again == labels


def test_too_few_distinct_rows(spark):
    x = np.zeros((10, 7))
    x[:5, 0] = 1.0
    with pytest.raises(mdl.ModelInputError):
        fit_segment_model(_features(spark, x))


def test_one_pass_gives_moments_and_covariance(spark):
    x = np.random.default_rng(4).normal(1e6, 3, (200, len(MODEL_INPUTS)))
    x[:, 2] = 5.0  # a constant input
    inputs = _inputs(spark, x)
    m, cov = mdl.moments_and_covariance(inputs)
    assert m.means == pytest.approx(x.mean(0)) and m.rows == 200
    scaled = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    assert np.allclose(cov, scaled.T @ scaled / 200, atol=1e-9)
