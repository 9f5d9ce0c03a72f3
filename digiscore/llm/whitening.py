"""Whitening of embeddings: exact sums of products from bit planes, then principal components.

Vectors become whole numbers. A block's components, shifted to start at 0, are
cut into bit planes, and each plane is packed into 64-bit words along the rows.
The sum of products of two dimensions is then a weighted count of the bits that
their planes share. These sums are exact, also when many tasks add them up, so
the covariance is centred without rounding before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.llm.common import staged, table

#: Rows whose bits are counted at a time.
BLOCK = 16_384
#: Components are cut off beyond this, so that all sums of a block fit into 64 bits.
LARGEST = 2**20
#: Components with a smaller share of the largest variance have no direction of their own.
LEAST_SHARE = 1e-12


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, x): components as floor(scale * c); rows without a full finite vector are left out."""
    x = F.transform("embedding", lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * scale))))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where((F.size("embedding") > 0) & finite).select("vec_id", x.alias("x"))


def scatter(x: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns of a block of whole numbers, exactly."""
    rows, width = x.shape
    low = x.min(0)
    shifted = x - low
    planes, weights, owners = [np.empty((0, -(-rows // 64)), np.uint64)], [], []
    for bit in range(int(shifted.max()).bit_length()):
        plane = np.packbits((shifted >> bit & 1).astype(bool), axis=0)
        used = np.flatnonzero(plane.any(0))
        planes.append(np.pad(plane[:, used], ((0, -len(plane) % 8), (0, 0))).T.copy().view(np.uint64))
        weights += [1 << bit] * len(used)
        owners += used.tolist()
    planes, weights, owners = np.concatenate(planes), np.array(weights, np.int64), np.array(owners, np.int64)
    both, bits = np.empty_like(planes), np.empty(planes.shape, np.uint8)
    products, squares = np.zeros((width, width), np.int64), np.zeros(width, np.int64)
    for i, plane in enumerate(planes):  # each pair of planes once
        np.bitwise_count(np.bitwise_and(planes[i:], plane, out=both[i:]), out=bits[i:])
        shared = weights[i] * weights[i:] * bits[i:].sum(1, dtype=np.uint16)
        np.add.at(products[owners[i]], owners[i + 1 :], shared[1:])
        squares[owners[i]] += shared[0]
    products += products.T + np.diag(squares)
    sums = shifted.sum(0)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def moments(vectors: DataFrame) -> dict[int, tuple[int, list[int], list[list[int]]]]:
    """For each length of vectors: how many there are, the sums of their components and of all products."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[np.ndarray]] = {}

        def summed(width: int) -> pd.DataFrame:
            x = np.stack(held.pop(width))
            values = [len(x), *x.sum(0).tolist(), *scatter(x).ravel().tolist()]
            return pd.DataFrame({"width": width, "place": range(len(values)), "value": values})

        for frame in frames:
            for x in frame["x"]:
                held.setdefault(len(x), []).append(x)
                if len(held[len(x)]) == BLOCK:
                    yield summed(len(x))
        for width in list(held):
            yield summed(width)

    parts = vectors.select("x").mapInPandas(partial, "width int, place long, value long")
    found: dict[int, list[int]] = {}
    total = F.sum(F.col("value").cast("decimal(38,0)")).alias("value")
    # One number for each pair of dimensions, however many vectors there are.
    for r in parts.groupBy("width", "place").agg(total).orderBy("width", "place").collect():
        found.setdefault(r.width, []).append(int(r.value))
    return {d: (v[0], v[1 : d + 1], [v[i : i + d] for i in range(d + 1, len(v), d)]) for d, v in found.items()}


class Whitening:
    """Principal components of vectors of one length, scaled to variance 1."""

    def __init__(self, n: int, sums: list[int], products: list[list[int]], k: int):
        self.n, self.sums = n, np.array(sums, np.int64)
        # Whole numbers of any size: each entry is rounded only once.
        variance = np.array([[(n * p - a * b) / n**2 for p, b in zip(row, sums)] for row, a in zip(products, sums)])
        values, vectors = np.linalg.eigh(variance)
        values, vectors = values[::-1], vectors[:, ::-1]
        kept = [i for i in range(min(k, len(values))) if values[i] > LEAST_SHARE * values[0]]
        self.directions, self.scales = vectors[:, kept], np.sqrt(values[kept])
        self.explained = values[kept] / variance.trace() if kept else values[kept]

    def deviations(self, x: np.ndarray) -> list[int]:
        """n times each row less the sums: squared lengths, exactly."""
        centred = self.n * x - self.sums
        if len(self.sums) * float(np.abs(centred).max(initial=0)) ** 2 < 2**62:
            return (centred**2).sum(1).tolist()
        return [sum(c * c for c in row) for row in centred.tolist()]

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n @ self.directions / self.scales


def identity_errors(vectors: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """For each length the largest difference between the whitened vectors' covariance and the identity."""

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {w: np.zeros((len(m.scales) + 1,) * 2) for w, m in models.items()}
        for frame in frames:
            for width, own in frame.groupby(frame["x"].str.len()):
                y = models[width].apply(np.stack(own["x"]))
                y = np.column_stack([np.ones(len(y)), y])
                sums[width] += y.T @ y
        yield pd.DataFrame([(w, i, v) for w, s in sums.items() for i, v in enumerate(s.ravel().tolist())], columns=["width", "place", "value"])

    parts = vectors.select("x").mapInPandas(products, "width int, place int, value double")
    found: dict[int, list[float]] = {w: [] for w in models}
    for r in parts.groupBy("width", "place").agg(F.sum("value").alias("value")).orderBy("width", "place").collect():
        found[r.width].append(r.value)
    errors = {}
    for width, values in found.items():
        s = np.array(values).reshape(len(models[width].scales) + 1, -1) / models[width].n
        errors[width] = float(np.abs(s[1:, 1:] - np.outer(s[0, 1:], s[0, 1:]) - np.eye(len(s) - 1)).max(initial=0.0))
    return errors


def whiten(vectors: DataFrame, k: int = 4) -> DataFrame:
    """The first ``k`` whitened components of every row of (vec_id, x).

    One row for each vector and component: vec_id, component (from 1, by
    falling variance), n (different vectors that the components were fitted
    on), deviation (squared length of n * x less the sum of all x; null beyond
    64 bits), whitened, explained (the component's share of the variance) and
    identity_error. Repeated vectors count once in the fit, and every row of
    theirs is returned. Vectors of different lengths are whitened apart.
    Directions in which nothing varies give no rows, so neither does a table
    whose vectors are all alike. Rows without a vec_id are kept.
    """
    fitted = staged(vectors.select("x").distinct(), "distinct-vectors")
    models = {width: Whitening(*found, k) for width, found in moments(fitted).items()}
    errors = identity_errors(fitted, models)

    def components(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, own in frame.groupby(frame["x"].str.len()):
                m, x = models[width], np.stack(own["x"])
                size, deviations = len(m.scales), [d if d < 2**63 else None for d in m.deviations(x)]
                yield pd.DataFrame({
                    "vec_id": own["vec_id"].astype("Int64").repeat(size), "component": np.tile(np.arange(1, size + 1), len(x)), "n": m.n,
                    "deviation": pd.array(deviations, "Int64").repeat(size), "whitened": m.apply(x).ravel(),
                    "explained": np.tile(m.explained, len(x)), "identity_error": errors[width],
                })

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.select("vec_id", "x").mapInPandas(components, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Four whitened components of every embedding."""
    return whiten(whole_vectors(table(spark, root, "embeddings")))
