"""Layout of the tables the daily job writes under one workspace folder.

    curated/<table>/dt=D/        Parquet, one folder per raw table
    features/dt=D/               Parquet
    cdi_daily/dt=D/              header CSV (customer_id, asof_date, cdi)
    cdi_segments_daily/dt=D/     header CSV (customer_id, cdi, segment)
    metrics/dt=D/                Parquet (metric, segment, value)
    models/as_of=D/              the fitted model and its report
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from digiscore import schemas
from digiscore.config import RAW_TABLES, date_range
from digiscore.sources.raw import MissingInputError
from digiscore.sources.tables import DatedTable


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def curated(self, table: str) -> DatedTable:
        if table not in RAW_TABLES:
            raise KeyError(table)
        return DatedTable(self.spark, f"{self.root}/curated/{table}", schemas.curated(table))

    @property
    def features(self) -> DatedTable:
        return DatedTable(self.spark, f"{self.root}/features", schemas.FEATURES)

    @property
    def cdi_daily(self) -> DatedTable:
        return DatedTable(self.spark, f"{self.root}/cdi_daily", schemas.CDI_DAILY, fmt="csv")

    @property
    def segments(self) -> DatedTable:
        return DatedTable(self.spark, f"{self.root}/cdi_segments_daily", schemas.CDI_SEGMENTS_DAILY, fmt="csv")

    @property
    def metrics(self) -> DatedTable:
        return DatedTable(self.spark, f"{self.root}/metrics", schemas.METRICS)

    def model_path(self, as_of: str) -> str:
        return f"{self.root}/models/as_of={as_of}"

    def sub(self, name: str) -> "Warehouse":
        """A separate warehouse for one report's own outputs."""
        return Warehouse(self.spark, f"{self.root}/{name}")


class CuratedDrops:
    """The curated drops of a warehouse, read like raw drops (``dt`` as ``ingest_date``).

    Only complete partitions are visible, and a slice lists just the dates it
    needs, so the scan is pruned to those partition folders. A slice with a date
    that was not curated is an error: its rows would be missing without notice.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def _read(self, name: str, days: list[str] | None):
        return self.warehouse.curated(name).read(days).drop("dt")

    def table(self, name: str):
        return self._read(name, None)

    def slice(self, name: str, first: str | None, last: str):
        done = set(self.warehouse.curated(name).dates())
        start = min((d for t in RAW_TABLES for d in self.warehouse.curated(t).dates()[:1]), default=last)
        days = date_range(max(start, first or start), last)
        missing = [d for d in days if d not in done]
        if missing:
            raise MissingInputError(f"{name} was not curated for {len(missing)} dates from {missing[0]}")
        return self._read(name, days)
