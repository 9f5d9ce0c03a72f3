"""Helpers shared by the text operators: tables, staged results, word hashes, components."""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.session import checkpoint_root

#: Most ids that are sent to every executor; longer lists are joined through a shuffle.
BROADCAST_IDS = 1_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the cluster's shared folder and read it back.

    A finished stage then survives lost executors, and later passes read the
    file instead of computing the rows again. The folder is new on every call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/digiscore-text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mark_ids(docs: DataFrame, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """``docs`` with a boolean column ``flag``: whether the row's id is in ``ids``.

    The id list goes to every executor while it has at most ``BROADCAST_IDS``
    rows (16 MB); a longer one is joined through a shuffle.
    """
    listed = ids.select(F.col(id_col)).where(F.col(id_col).isNotNull()).distinct().withColumn(flag, F.lit(True))
    if listed.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, id_col, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def words_of(text: str | None) -> list[bytes]:
    """The text's words (runs without ASCII white space), A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of an undirected graph, as (id, component).

    ``edges`` has long columns ``a`` and ``b``; ``component`` is the smallest id
    that links reach. In each round all ids with the same label take the smallest
    label next to any of them, and then the label of that label, so that long
    chains settle in about the logarithm of their length, whatever the order of
    their ids. Only ids with an edge are returned. Rounds are cut with checkpoints.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    both = staged(
        edges.select("a", "b").where("a <> b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")).where("a <> b")).distinct(),
        "edges",
    )
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    labels = labels.checkpoint()
    for _ in range(max_rounds):
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").groupBy(F.col("component").alias("old")).agg(F.min(F.least("component", "near")).alias("mid"))
        jump = labels.select(F.col("id").alias("mid"), F.col("component").alias("far"))
        moved = lower.join(jump, "mid", "left").select("old", F.least("mid", F.coalesce("far", "mid")).alias("component"))
        new = labels.select("id", F.col("component").alias("old")).join(moved, "old").select("id", "old", "component")
        new = new.checkpoint()
        changed = new.where("old <> component").limit(1).count()
        labels = new.select("id", "component")
        if not changed:
            return labels
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
