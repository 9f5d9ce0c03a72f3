"""Streaming readers of a landing area where each raw table receives one folder per drop.

    <landing>/<table>/ingest_date=<D>/*.csv      header CSV, every column text
    <landing>/metric_points/*.parquet            metric points in arrival order

Files are picked up in arrival (modification time) order; ``ingest_date`` is
filled in from the folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from digiscore.config import RAW_COLUMNS
from digiscore.sources.raw import read_csv_files


def raw_schema(table: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in (*RAW_COLUMNS[table], "ingest_date")])


def read_drops(
    spark: SparkSession, landing: str, table: str, files_per_batch: int = 1_000, null_value: str | None = None
) -> DataFrame:
    """The drops of one raw table as a stream, ``files_per_batch`` files per micro-batch, with each row's ``file_path``.

    ``null_value`` is the text that stands for null in the files (by default an
    empty field).
    """
    reader = spark.readStream
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return (
        reader.schema(raw_schema(table))
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(f"{landing.rstrip('/')}/{table}")
        .select("*", "_metadata.file_path")
    )


def by_header(batch: DataFrame, table: str, null_value: str | None = None) -> DataFrame:
    """A micro-batch of ``read_drops`` with its columns bound by header name.

    A stream has one schema, which binds by position, while files may order
    their columns differently. The batch therefore only says which files are new.
    """
    files = [r[0] for r in batch.select("file_path").distinct().collect()]
    if not files:
        return batch
    base = files[0].split("/ingest_date=")[0]
    options = {} if null_value is None else {"nullValue": null_value}
    return read_csv_files(batch.sparkSession, sorted(files), (*RAW_COLUMNS[table], "ingest_date"), base=base, **options)
