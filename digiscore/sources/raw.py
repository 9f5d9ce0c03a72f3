"""Readers of the raw daily drops.

Two layouts are supported, both holding every column as text:

* a landing area of header CSV files, one folder per drop:
  ``<root>/ingest_date=<D>/<table>.csv`` (the delivery format);
* one Parquet data set per table, with an ``ingest_date`` text column or
  ``ingest_date=<D>`` partition folders: ``<root>/<table>.parquet`` or
  ``<root>/<table>/``.

Columns are always bound by header name, never by position, and a drop slice is
expressed as a filter on ``ingest_date`` so that partition pruning (or Parquet
statistics) skip the drops outside the slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.config import RAW_COLUMNS


class MissingInputError(RuntimeError):
    """A raw input that a job needs is absent."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_csv_files(spark: SparkSession, files: list[str], columns: tuple[str, ...], base: str | None = None, **options) -> DataFrame:
    """Header CSV files with their columns bound by name, whatever order each file has.

    Files with the same header line are read together. ``options`` go to the reader.
    """
    by_header: dict[str, list[str]] = {}
    for path in files:
        by_header.setdefault(_first_line(spark, path), []).append(path)
    parts = []
    for header, paths in sorted(by_header.items()):
        reader = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options)
        df = (reader.option("basePath", base) if base else reader).csv(paths)
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise MissingInputError(f"{paths[0]} lacks columns {missing}")
        parts.append(df.select(*[F.col(c).cast("string").alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return str(jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine())
    finally:
        stream.close()


class RawDrops:
    """The seven raw tables under one root, read as all-text DataFrames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _parquet_path(self, name: str) -> str | None:
        for candidate in (f"{self.root}/{name}.parquet", f"{self.root}/{name}"):
            if _exists(self.spark, candidate):
                return candidate
        return None

    def table(self, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        """All drops of one table: its declared columns as text, plus ``ingest_date``."""
        columns = columns or RAW_COLUMNS.get(name)
        path = self._parquet_path(name)
        if path is not None:
            df = self.spark.read.parquet(path)
        else:
            files = _csv_files(self.spark, f"{self.root}/ingest_date=*/{name}.csv")
            if not files:
                raise MissingInputError(f"no raw input for table {name!r} under {self.root}")
            return read_csv_files(self.spark, files, (*columns, "ingest_date"), base=self.root)
        if columns is None:
            return df
        missing = [c for c in (*columns, "ingest_date") if c not in df.columns]
        if missing:
            raise MissingInputError(f"raw table {name!r} lacks columns {missing}")
        return df.select(*[F.col(c).cast("string").alias(c) for c in (*columns, "ingest_date")])

    def drop(self, name: str, day: str) -> DataFrame:
        """One drop of one table. A drop that is absent is an error."""
        path = self._parquet_path(name)
        if path is None:
            csv_path = f"{self.root}/ingest_date={day}/{name}.csv"
            if not _exists(self.spark, csv_path):
                raise MissingInputError(f"drop {day} has no {name}.csv under {self.root}")
            files = _csv_files(self.spark, csv_path)
            return read_csv_files(self.spark, files, RAW_COLUMNS[name]).withColumn("ingest_date", F.lit(day))
        return self.table(name).where(F.col("ingest_date") == F.lit(day))

    def slice(self, name: str, first: str | None, last: str) -> DataFrame:
        """Drops ``first`` to ``last`` inclusive (from the beginning when ``first`` is None)."""
        cond = F.col("ingest_date") <= F.lit(last)
        if first is not None:
            cond = cond & (F.col("ingest_date") >= F.lit(first))
        return self.table(name).where(cond)

    def has_table(self, name: str) -> bool:
        if self._parquet_path(name) is not None:
            return True
        return bool(_csv_files(self.spark, f"{self.root}/ingest_date=*/{name}.csv"))


def _csv_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files that a pattern names, or that lie in the folders it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    for found in fs.globStatus(hpath) or []:
        inside = fs.listStatus(found.getPath()) if found.isDirectory() else [found]
        files += [str(f.getPath()) for f in inside if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    return sorted(files)
