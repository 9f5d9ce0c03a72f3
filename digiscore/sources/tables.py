"""The job's own tables: dated partitions that one run date replaces in place.

A dated table is a folder of ``dt=<D>`` partitions. Writing date D overwrites
the folder ``dt=D`` itself, so other dates are never touched and an empty new
day leaves no stale rows behind. A partition counts as complete only when its
commit marker exists, which is what restartable backfills check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
PENDING_MARKER = "_PENDING"

# CSV options that keep text exact: no trimming of leading or trailing spaces.
# Null is written as \N so that it stays apart from the empty string.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N"}
EXACT_TEXT_WRITE = {**EXACT_TEXT, "emptyValue": '""'}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a model report, a commit log entry)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


class DatedTable:
    """A table of ``dt=<D>`` partitions stored as Parquet or header CSV."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet"):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported format {fmt!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt

    def partition_path(self, day: str) -> str:
        return f"{self.root}/dt={day}"

    def is_complete(self, day: str) -> bool:
        return path_exists(self.spark, f"{self.partition_path(day)}/{SUCCESS_MARKER}")

    def dates(self) -> list[str]:
        """Dates with a complete partition, ascending."""
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("dt=") and self.is_complete(name[3:]):
                out.append(name[3:])
        return out

    def write(self, df: DataFrame, day: str) -> None:
        """Replace the partition of one date with ``df`` (the ``dt`` column is implied)."""
        cols = [f.name for f in self.schema.fields]
        out = df.select(*[F.col(c).cast(self.schema[c].dataType) for c in cols])
        writer = out.write.mode("overwrite")
        if self.fmt == "csv":
            writer.option("header", True).options(**EXACT_TEXT_WRITE).csv(self.partition_path(day))
        else:
            writer.parquet(self.partition_path(day))

    def write_many(self, df: DataFrame, days: list[str]) -> None:
        """Replace the partitions of ``days`` with the rows of ``df`` (which has a ``dt`` column).

        One job writes every date (dynamic partition overwrite, so other dates
        stay); each date then gets its own commit marker, and a date without
        rows gets an empty partition.
        """
        cols = [f.name for f in self.schema.fields]
        # Rebalancing by dt lets adaptive execution size the write tasks: a date gets
        # a few files of reasonable size (large dates are split, small ones merged)
        # instead of one small file from every upstream task.
        out = (
            df.where(F.col("dt").isin(list(days)))
            .select(*[F.col(c).cast(self.schema[c].dataType) for c in cols], F.col("dt").cast("string"))
            .hint("rebalance", "dt")
        )
        # The overwrite replaces only the folders of dates that have rows. A mark put into
        # every folder first is still there afterwards where nothing was replaced.
        present = [d for d in days if path_exists(self.spark, self.partition_path(d))]
        for day in present:
            write_text(self.spark, f"{self.partition_path(day)}/{PENDING_MARKER}", "")
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt")
        if self.fmt == "csv":
            writer.option("header", True).options(**EXACT_TEXT_WRITE).csv(self.root)
        else:
            writer.parquet(self.root)
        for day in days:
            if path_exists(self.spark, self.partition_path(day)) and not path_exists(
                self.spark, f"{self.partition_path(day)}/{PENDING_MARKER}"
            ):
                write_text(self.spark, f"{self.partition_path(day)}/{SUCCESS_MARKER}", "")
            else:
                self.write(self.spark.createDataFrame([], self.schema), day)

    def add_batch(self, df: DataFrame, days: list[str], batch_id: int) -> None:
        """Add one batch's rows to the partitions of ``days``; the same batch again replaces only itself.

        Each batch has its own folder in a date's partition, so files of one
        date can arrive in any number of batches.
        """
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        for day in days:
            df.where(F.col("dt") == day).select(*cols).write.mode("overwrite").parquet(f"{self.partition_path(day)}/batch-{batch_id}")
            write_text(self.spark, f"{self.partition_path(day)}/{SUCCESS_MARKER}", "")

    def read_day(self, day: str) -> DataFrame | None:
        """The rows of one complete partition, or None when the date was never written."""
        if not self.is_complete(day):
            return None
        reader = self.spark.read.schema(self.schema)
        if self.fmt == "csv":
            return reader.option("header", True).options(**EXACT_TEXT).csv(self.partition_path(day))
        return reader.option("recursiveFileLookup", True).parquet(self.partition_path(day))

    def read_either(self, day: str) -> DataFrame | None:
        """The rows of one complete partition from its CSV files or, where it has none, its Parquet files.

        A date that holds both is read once. None when the date was never written.
        """
        if not self.is_complete(day):
            return None
        names = list_children(self.spark, self.partition_path(day))
        fmt = "csv" if any(".csv" in n for n in names) else "parquet"
        reader = self.spark.read.schema(self.schema).option("pathGlobFilter", f"*.{fmt}*")
        if fmt == "csv":
            reader = reader.option("header", True).options(**EXACT_TEXT)
        return reader.format(fmt).load(self.partition_path(day))

    def read(self, days: list[str] | None = None) -> DataFrame:
        """Rows of all (or the given) complete partitions, with ``dt`` as text."""
        days = self.dates() if days is None else [d for d in days if self.is_complete(d)]
        full = StructType(list(self.schema.fields)).add("dt", "string")
        if not days:
            return self.spark.createDataFrame([], full)
        reader = self.spark.read.schema(full).option("basePath", self.root)
        paths = [self.partition_path(d) for d in days]
        if self.fmt == "csv":
            return reader.option("header", True).options(**EXACT_TEXT).csv(paths)
        return reader.parquet(*paths)
