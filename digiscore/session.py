"""Where a job writes: the shared folder named by ``spark.checkpoint.dir``.

Every written table (curated drops, features, scores, models, segments,
metrics) lives under one workspace folder inside the checkpoint folder that the
cluster shares between executors, so that lineage can be cut with a written
table and a lost executor never loses a finished stage.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_FOLDER = "digiscore"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the session; only a local-mode session without one gets a fresh
    temporary folder, since a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random sub-folder for RDD checkpoints; write beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before running jobs")
    folder = tempfile.mkdtemp(prefix="digiscore-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession, source: str) -> str:
    """Workspace of the jobs that read one input root.

    Outputs derived from different inputs never mix: the folder is keyed by the
    input location.
    """
    key = hashlib.sha1(os.path.abspath(source).encode() if "://" not in source else source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}/{key}"


def snapshot_workspace(spark: SparkSession, source: str) -> str:
    """Workspace of reports over an input root as it is now.

    Its name depends on the path, length and time of every input file, so
    partitions finished earlier are used again only while the input is the same.
    File contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    mark = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
    return f"{workspace(spark, source)}/input-{mark & (2**64 - 1):016x}"


def task_count(rows: DataFrame, per_task: int) -> int:
    """Partitions for a shuffle that grows with ``rows``: the session's number, or more so that none gets over ``per_task`` on average.

    Adaptive execution merges small partitions but never splits those of a window,
    so with a fixed number each task would sort ever more rows and spill them.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // per_task))
