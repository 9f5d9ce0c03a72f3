"""Exact top-k search by inner product: the threshold algorithm over sorted lists.

Vectors are cut into blocks. In a block each dimension has its list of vectors
sorted by that component. A query walks all lists at once, from the end that
adds most to its score, and scores the vectors it meets. The components at the
current depth bound the score of every vector not met yet; once that bound lies
below the query's k-th best score the rest of the block is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digiscore.llm.common import staged, table

#: Vectors in a block of candidates, and queries in a block of queries.
BLOCK, QUERY_BLOCK = 8_192, 512
#: Candidate blocks, and about how many query blocks, that one task takes.
TASK_BLOCKS, TASK_QUERY_BLOCKS = 2, 16


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x); rows without a full finite vector are left out."""
    x = F.transform("embedding", lambda e: F.floor(e.cast("double") * scale))
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", x.alias("v"))


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of one length packed into blocks of at most ``size``: (width, ids, matrix)."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def packed(width: int) -> pd.DataFrame:
            ids, rows = zip(*held.pop(width))
            return pd.DataFrame({"width": [width], "ids": [np.array(ids, np.int64).tobytes()], "matrix": [np.stack(rows).astype(np.float64).tobytes()]})

        for frame in frames:
            for i, v in zip(frame["vec_id"], frame["v"]):
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == size:
                    yield packed(len(v))
        for width in list(held):
            yield packed(width)

    return vectors.mapInPandas(pack, "width int, ids binary, matrix binary")


def best_ids(found: list[tuple[float, int]], k: int) -> list[tuple[float, int]]:
    """The k highest (score, -id) of different ids; an id that is found several times has its best score."""
    best: dict[int, float] = {}
    for score, i in sorted(found, reverse=True):
        if len(best) == k:
            break
        best.setdefault(i, score)
    return [(score, i) for i, score in best.items()]


def search_block(q: np.ndarray, own: int, ids: np.ndarray, x: np.ndarray, order: np.ndarray, best: list[tuple[float, int]], k: int) -> list[tuple[float, int]]:
    """The k best (score, -id) of ``best`` and of one block, each id once, for the query ``q``.

    ``order`` holds, for each dimension, the rows of ``x`` by ascending component.
    Ties go to the smaller id, so a vector is skipped only if its score must be
    below the k-th best.
    """
    n, up, down = len(ids), np.flatnonzero(q > 0), np.flatnonzero(q < 0)
    met = np.zeros(n, bool)
    depth, step = 0, max(1, k)
    while depth < n:
        end = min(n, depth + step)
        new = np.zeros(n, bool)
        new[order[up, n - end : n - depth]] = True
        new[order[down, depth:end]] = True
        if not len(up) + len(down):
            new[:] = True  # every score is 0
        new = np.flatnonzero(new & ~met)
        met[new] = True
        score = x[new] @ q
        if len(best) == k:
            keep = score >= best[-1][0]
            new, score = new[keep], score[keep]
        best = best_ids(best + [(s, -i) for s, i in zip(score.tolist(), ids[new].tolist()) if i != own], k)
        bound = x[order[up, n - end], up] @ q[up] + x[order[down, end - 1], down] @ q[down]
        if met.all() or (len(best) == k and bound < best[-1][0]):
            break
        depth, step = end, step * 4
    return best


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query over ``vectors``, its own row left out.

    Both tables have vec_id and v, an array of whole numbers as doubles; the
    result has query_id, rank (from 1), vec_id and score. Equal scores rank by
    smaller vec_id. A query with fewer candidates gets fewer rows. Only vectors
    of the query's length are candidates. Rows that repeat a vec_id are one match,
    or one query, with the best of their scores. Scores are exact below 2^53.
    """
    candidates = staged(blocks(vectors, BLOCK), "vectors")
    parts = max(1, -(-candidates.count() // TASK_BLOCKS))
    asked = staged(blocks(queries, QUERY_BLOCK), "queries")
    shares = max(1, -(-asked.count() // TASK_QUERY_BLOCKS))

    def everywhere(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int").alias(name)

    # Every share of the queries meets every part of the candidates in a task of its own,
    # so a task's memory does not grow with either table.
    left = asked.select("*", dealt("share", shares), everywhere("part", parts))
    right = candidates.select("*", dealt("part", parts), everywhere("share", shares))

    def search(key: tuple, asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        best: dict[tuple[int, int], list[tuple[float, int]]] = {}
        for width, ids, matrix in given[["width", "ids", "matrix"]].itertuples(index=False):
            ids, x = np.frombuffer(ids, np.int64), np.frombuffer(matrix).reshape(-1, width)
            order = np.argsort(x, axis=0, kind="stable").T
            for n, (w, own, rows) in enumerate(asked[["width", "ids", "matrix"]].itertuples(index=False)):
                if w == width:
                    for at, (i, q) in enumerate(zip(np.frombuffer(own, np.int64).tolist(), np.frombuffer(rows).reshape(-1, w))):
                        best[n, at] = search_block(q, i, ids, x, order, best.get((n, at), []), k)
        owners = [np.frombuffer(own, np.int64) for own in asked["ids"]]
        found = [(int(owners[n][at]), -i, int(s), n * QUERY_BLOCK + at) for (n, at), top in best.items() for s, i in top]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score", "at"])

    found = left.groupBy("part", "share").cogroup(right.groupBy("part", "share")).applyInPandas(search, "query_id long, vec_id long, score long, at long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others."""
    vectors = whole_vectors(table(spark, root, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
