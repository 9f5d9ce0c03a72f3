"""Drops that arrive in many files, late, in another column order or not at all. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from digiscore.functions.columns import parse_number
from digiscore.operators.snapshot import SNAPSHOT_COLUMNS
from digiscore.sources.raw import MissingInputError, RawDrops
from digiscore.sources.tables import DatedTable
from digiscore.sources.warehouse import CuratedDrops, Warehouse
from digiscore.streaming.curate_stream import run_curation
from digiscore.streaming.master_upsert import CustomerMaster


def put(path: str, *lines: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def curated_customers(warehouse: Warehouse) -> list[tuple]:
    rows = warehouse.curated("statements").read().select("dt", "customer_id", "delivery_mode").collect()
    return sorted(map(tuple, rows))


def test_stream_keeps_every_file_of_a_drop(spark, scratch_dir):
    landing, warehouse = f"{scratch_dir}/landing", Warehouse(spark, f"{scratch_dir}/warehouse")

    def curate():
        run_curation(spark, landing, warehouse, f"{scratch_dir}/checkpoints", tables=("statements",))

    want = []
    for i in range(25):
        put(f"{landing}/statements/ingest_date=2025-06-01/part-{i}.csv", "customer_id,delivery_mode", f"C{i:03d},paper")
        want.append(("2025-06-01", f"C{i:03d}", "paper"))
    curate()
    assert curated_customers(warehouse) == want
    # The next day's drop, with its columns the other way round, and a late file of the first.
    put(f"{landing}/statements/ingest_date=2025-06-02/part-0.csv", "delivery_mode,customer_id", "electronic,C100")
    put(f"{landing}/statements/ingest_date=2025-06-01/part-late.csv", "customer_id,delivery_mode", "C099,paper")
    curate()
    curate()
    assert curated_customers(warehouse) == sorted([*want, ("2025-06-01", "C099", "paper"), ("2025-06-02", "C100", "electronic")])
    assert warehouse.curated("statements").read_day("2025-06-01").count() == 26


def test_csv_drops_bind_columns_by_name(spark, scratch_dir):
    put(f"{scratch_dir}/ingest_date=2025-06-01/statements.csv", "customer_id,delivery_mode", "C1,paper")
    put(f"{scratch_dir}/ingest_date=2025-06-02/statements.csv", "delivery_mode,customer_id", "electronic,C2")
    rows = RawDrops(spark, scratch_dir).table("statements").orderBy("ingest_date").collect()
    assert [tuple(r) for r in rows] == [("C1", "paper", "2025-06-01"), ("C2", "electronic", "2025-06-02")]


def test_rerun_without_rows_empties_the_date(spark, scratch_dir):
    table = DatedTable(spark, f"{scratch_dir}/t", spark.createDataFrame([], "x long").schema)
    rows = spark.createDataFrame([(1, "2025-06-01"), (2, "2025-06-02")], "x long, dt string")
    days = ["2025-06-01", "2025-06-02"]
    table.write_many(rows, days)
    table.write_many(rows.where("x = 2"), days)
    assert [tuple(r) for r in table.read().collect()] == [(2, "2025-06-02")]
    assert table.dates() == days


def test_uncurated_date_is_an_error(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    for table, days in (("customers", ["2025-06-01", "2025-06-02"]), ("trades", ["2025-06-02"])):
        target = warehouse.curated(table)
        for day in days:
            target.write(spark.createDataFrame([], target.schema), day)
    drops = CuratedDrops(warehouse)
    assert drops.slice("customers", None, "2025-06-02").count() == 0
    with pytest.raises(MissingInputError):
        drops.slice("trades", None, "2025-06-02")


def test_late_customer_drop_is_merged(spark, scratch_dir):
    def drop(customer: str, day: str):
        values = {"customer_id": customer, "ingest_date": day}
        return spark.range(1).select(*[F.lit(values.get(c)).cast("string").alias(c) for c in SNAPSHOT_COLUMNS])

    master, days = CustomerMaster(spark, f"{scratch_dir}/master"), ["2025-06-01", "2025-06-02", "2025-06-03"]
    on_time = drop("C1", days[0]).union(drop("C3", days[2]))
    master.merge(on_time, days)
    assert master.merged_drops() == [days[0], days[2]]
    merged = master.merge(on_time.union(drop("C2", days[1])), days)
    assert sorted(r.customer_id for r in merged.collect()) == ["C1", "C2", "C3"]
    assert master.merged_drops() == days


def test_numbers_ignore_all_white_space_around(spark):
    rows = spark.createDataFrame([("\t1 \n",), (" 2.5",), ("1 0",), ("\t",)], "x string")
    assert [r[0] for r in rows.select(parse_number("x")).collect()] == [1.0, 2.5, None, None]
