"""Hard-negative mining and whitening against plain restatements. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from digiscore.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, v string, x string, width int"
ODD = [None, [], [math.nan] * 6, [None] * 6, [math.inf] * 6, [1.0] * 5 + [None]]


def table(spark, rows):
    """Vectors with three more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, "v", "x", 1) for i, v, label in rows], SCHEMA)


def hard_negatives_by_all_scores(rows, anchors, least=80):
    """Every score of every anchor, sorted."""
    found = set()
    for a, (q, own) in rows.items():
        scores = sorted((-int(q @ v), i, label) for i, (v, label) in rows.items() if i != a and len(v) == len(q))
        for s, p, _ in [x for x in scores if x[2] == own][:5] if a in anchors else []:
            inside = [(n, i) for n, i, label in scores if label != own and least * -s <= 100 * -n <= 100 * -s][:5]
            found |= {(a, p, rank + 1, i, -s, -n) for rank, (n, i) in enumerate(inside)}
    return found


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 32)
    monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(scale=0.6, size=6)).round(1).tolist(), int(rng.integers(0, 4))) for i in range(200)]
    rows += [(200 + i, rows[0][1], i % 3) for i in range(12)]  # ties
    rows += [(212, [0.0] * 6, 1), (213, [-x for x in rows[0][1]], rows[0][2]), (214, [1.0, 2.0], 1), (215, [2.0, 2.0], 1), (216, [1.0, 2.0], 2)]
    odd = [*((300 + i, v, 1) for i, v in enumerate(ODD)), (310, rows[1][1], None), (None, rows[1][1], 1)]
    vectors = hard_negatives.whole_vectors(table(spark, [*rows, *odd, rows[5], rows[5]]))
    x = {i: (np.floor(256 * np.float32(v).astype(float)), label) for i, v, label in rows}
    anchors = {i for i in x if i % 10 == 0 or i > 211}
    got = hard_negatives.mine(vectors.where("vec_id % 10 = 0 or vec_id > 211"), vectors)
    want = hard_negatives_by_all_scores(x, anchors)
    assert len(want) > 100 and any(r[0] == 214 for r in want)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert hard_negatives.mine(vectors.where("false"), vectors.where("false")).count() == 0


def test_bounds_hold_and_shut_out_far_candidates(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 6)) * 4
    rows = [(i, (centres[i % 5] + rng.normal(scale=0.2, size=6)).tolist(), i % 5) for i in range(400)]
    stored = hard_negatives.blocks(hard_negatives.whole_vectors(table(spark, rows)).coalesce(1)).collect()
    for block in map(hard_negatives.Block, stored):
        for q in block.x[:20]:
            low, high = block.bounds(q)
            scores = block.x @ q
            assert (low <= scores).all() and (scores <= high).all()
            assert (high >= 0.8 * scores.max()).mean() < 0.7


@pytest.mark.parametrize("reach", [1, 300, 2**20])
def test_bit_planes_give_exact_products(reach):
    x = np.random.default_rng(3).integers(-reach, reach, (130, 7))
    assert (whitening.scatter(x) == x.T @ x).all()
    assert (whitening.scatter(x[:1]) == x[:1].T @ x[:1]).all()


def test_whitened_vectors_match_a_plain_fit(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 50)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 6)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.1])
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)] + [(None, x[0].tolist(), 1)] * 400  # one vector very often
    rows += [(500 + i, v, 1) for i, v in enumerate(ODD)] + [(600, [1.0, 2.0], 1)]
    got = whitening.whiten(whitening.whole_vectors(table(spark, rows))).toPandas()
    assert len(got) == 700 * 4 and set(got["component"]) == {1, 2, 3, 4} and set(got["n"]) == {300}
    whole = np.floor(256 * np.float32(x).astype(float))
    centred = whole - whole.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for c, own in got[got["vec_id"].notna()].groupby("component"):
        y = own.sort_values("vec_id")
        assert np.abs(np.abs(y["whitened"]) - np.abs(want[:, c - 1])).max() < 1e-9
        assert y["deviation"].tolist() == ((300 * whole - whole.sum(0)) ** 2).sum(1).astype(int).tolist()
        assert y["explained"].tolist() == pytest.approx([values[-c] / values.sum()] * 300)
    assert got["identity_error"].max() < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    same = table(spark, [(i, [1.0, 2.0], 1) for i in range(5)])
    assert whitening.whiten(whitening.whole_vectors(same)).count() == 0
    assert whitening.whiten(whitening.whole_vectors(same.where("false"))).count() == 0
    line = whitening.whiten(whitening.whole_vectors(table(spark, [(i, [float(i), 2.0 * i], 1) for i in range(5)]))).collect()
    assert [r.component for r in line] == [1] * 5 and {round(r.explained, 9) for r in line} == {1.0}
