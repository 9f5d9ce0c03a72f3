"""Hard negatives: for each anchor and positive, the closest rows of other labels within a score window.

Candidates are stored in blocks with each vector's angles to a few reference
directions. The angle between two vectors lies between the difference and the
sum of their angles to any third direction, which bounds their inner product
from both sides. Only candidates whose bounds reach into an open window are
scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digiscore.llm.common import staged

#: Candidates in a block, and candidate blocks and anchors that one task takes.
BLOCK, TASK_BLOCKS, TASK_ANCHORS = 8_192, 2, 4_096
#: Reference directions of a block: the mean vectors of its most common labels.
REFERENCES = 16
#: Largest rounding error of an angle, and of a bound as a share of both lengths.
ANGLE_ERROR, SCORE_ERROR = 1e-6, 1e-9

BLOCKS = "width int, ids binary, labels binary, matrix binary, references binary, angles binary"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, v): components as floor(scale * x), one row for each vec_id.

    Rows without an id, a label or a full finite vector are left out. Of rows
    that repeat a vec_id the one with the greatest label, then vector, stays.
    """
    x = F.transform("embedding", lambda e: F.floor(e.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    best = F.max(F.struct(F.col("label").cast("long").alias("label"), x.alias("v"))).alias("best")
    return rows.groupBy("vec_id").agg(best).select("vec_id", "best.*")


def angles(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each row of ``x`` to each direction; a row of length 0 has any angle, here 90 degrees."""
    lengths = np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(directions, axis=1)
    return np.arccos(np.clip(np.divide(x @ directions.T, lengths, out=np.zeros(lengths.shape), where=lengths > 0), -1, 1))


def blocks(vectors: DataFrame) -> DataFrame:
    """Candidates of one length in blocks of any labels, with their angles to the block's references."""

    def packed(width: int, rows: list[tuple]) -> pd.DataFrame:
        ids, labels, x = (np.array(part) for part in zip(*rows))
        kinds, counts = np.unique(labels, return_counts=True)
        references = np.array([x[labels == kind].mean(0) for kind in kinds[np.argsort(-counts, kind="stable")][:REFERENCES]])
        parts = {"ids": ids.astype(np.int64), "labels": labels.astype(np.int64), "matrix": x, "references": references, "angles": angles(x, references)}
        return pd.DataFrame([{"width": width} | {name: part.tobytes() for name, part in parts.items()}])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple]] = {}
        for frame in frames:
            for row in zip(frame["vec_id"], frame["label"], frame["v"]):
                own = held.setdefault(len(row[2]), [])
                own.append(row)
                if len(own) == BLOCK:
                    yield packed(len(row[2]), held.pop(len(row[2])))
        for width, rows in held.items():
            yield packed(width, rows)

    return vectors.mapInPandas(pack, BLOCKS)


class Block:
    """One stored block of candidates."""

    def __init__(self, row):
        self.width = row.width
        self.ids, self.labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
        self.x, self.references = (np.frombuffer(part).reshape(-1, row.width) for part in (row.matrix, row.references))
        self.angles = np.frombuffer(row.angles).reshape(len(self.ids), -1).T.copy()
        self.lengths = np.linalg.norm(self.x, axis=1)

    def bounds(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest inner product that each candidate can have with ``q``."""
        own = angles(q[None], self.references)[0]
        nearest, farthest = np.zeros(len(self.ids)), np.full(len(self.ids), np.pi)
        for angle, stored in zip(own, self.angles):
            np.maximum(nearest, np.abs(stored - angle), out=nearest)
            both = stored + angle
            np.minimum(farthest, np.minimum(both, 2 * np.pi - both), out=farthest)
        size = self.lengths * np.linalg.norm(q)
        low = size * (np.cos(np.minimum(farthest + ANGLE_ERROR, np.pi)) - SCORE_ERROR)
        return low, size * (np.cos(np.maximum(nearest - ANGLE_ERROR, 0)) + SCORE_ERROR)

    def scored(self, q: np.ndarray, chosen: np.ndarray, least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the chosen candidates from ``least`` to ``most``, best first, ties by smaller id."""
        scores = self.x[chosen] @ q
        inside = (scores >= least) & (scores <= most)
        scores, ids = scores[inside], self.ids[chosen[inside]]
        order = np.lexsort((ids, -scores))
        return scores[order], ids[order]


def closest_of_own_label(block: Block, anchor_id: int, label: int, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the anchor's best ``k`` candidates with its label."""
    low, high = block.bounds(q)
    own = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
    if len(own) > k:
        own = own[high[own] >= np.partition(low[own], len(own) - k)[len(own) - k]]
    scores, ids = block.scored(q, own)
    return scores[:k], ids[:k]


def closest_in_windows(block: Block, label: int, q: np.ndarray, windows: list[tuple[int, int]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window (least, highest score) the (scores, ids) of its best ``k`` candidates with other labels."""
    low, high = block.bounds(q)
    reached = np.zeros(len(block.ids), bool)
    for least, most in windows:
        reached |= (high >= least) & (low <= most)
    scores, ids = block.scored(q, np.flatnonzero(reached & (block.labels != label)), min(w[0] for w in windows), max(w[1] for w in windows))
    for least, most in windows:
        first, last = np.searchsorted(-scores, -most, "left"), np.searchsorted(-scores, -least, "right")
        yield scores[first : min(last, first + k)], ids[first : min(last, first + k)]


def meet(anchors: DataFrame, candidates: DataFrame, search: Callable[[list, list[Block]], list[tuple]], schema: str) -> DataFrame:
    """``search`` over every share of the anchors and every part of the candidates, each pair in a task of its own.

    A task's memory grows with neither table, and no label or vector decides where a row goes.
    """
    parts, shares = max(1, -(-candidates.count() // TASK_BLOCKS)), max(1, -(-anchors.count() // TASK_ANCHORS))

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def task(key: tuple, asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = search(list(asked.itertuples(index=False)), [Block(row) for row in given.itertuples(index=False)])
        return pd.DataFrame(found, columns=[part.split()[0] for part in schema.split(", ")])

    left = anchors.select("*", dealt("anchor_id", shares).alias("share"), everywhere(parts).alias("part"))
    right = candidates.select("*", dealt("ids", parts).alias("part"), everywhere(shares).alias("share"))
    return left.groupBy("part", "share").cogroup(right.groupBy("part", "share")).applyInPandas(task, schema)


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """Hard negatives of ``anchors`` among ``vectors``; both have vec_id, label and v, an array of whole numbers as doubles.

    An anchor's positives are the other rows of its label with the highest inner
    products. For each positive the result has the best rows of other labels
    whose score is from ``least_percent`` to ``most_percent`` percent of the
    positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Equal scores rank by smaller vec_id.
    Fewer rows come back where there are fewer, none for a positive with a
    score below 0 or an anchor alone in its label. Only vectors of the anchor's
    length count. Scores are exact below 2^53.
    """
    candidates = staged(blocks(vectors), "candidates")
    asked = anchors.select(F.col("vec_id").alias("anchor_id"), "label", "v")

    def find_positives(rows: list, given: list[Block]) -> list[tuple]:
        return [
            (a.anchor_id, i, int(s))
            for a in rows for b in given if b.width == len(a.v)
            for s, i in zip(*closest_of_own_label(b, a.anchor_id, a.label, a.v, positives))
        ]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = meet(asked, candidates, find_positives, "anchor_id long, positive_id long, positive_score long")
    kept = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    own = kept.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    known = staged(asked.join(own, "anchor_id"), "anchors")

    def find_negatives(rows: list, given: list[Block]) -> list[tuple]:
        out = []
        for a in rows:
            windows = [(-(-least_percent * int(s) // 100), most_percent * int(s) // 100) for s in a.positive_scores]
            for b in given:
                if b.width == len(a.v):
                    for positive, score, (scores, ids) in zip(a.positive_ids, a.positive_scores, closest_in_windows(b, a.label, a.v, windows, negatives)):
                        out += [(a.anchor_id, positive, i, score, int(s)) for s, i in zip(scores, ids)]
        return out

    hard = meet(known, candidates, find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
