"""Test that changing a few keys avoids a full-table shuffle, even with auto-broadcast disabled."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import change, delivered, make_input_df, rows
from tillstar.incremental.orders import OrderBook
from tillstar.incremental.upserts import Upsert
from tillstar.plans.dimensions import ORDERS_EXTRACT, ORDERS_TABLE, SALE_TIMES
from tillstar.plans.facts import MAX_BROADCAST_ORPHANS
from tillstar.schemas import EXTRACT_SCHEMAS
from tillstar.sources.deliveries import SALE_TIME_FILES

NUM_SALES = 20_000


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def extract(spark, extract_name: str) -> DataFrame:
    """Generate one row per sale, with synthetic keys that compress as poorly as real ones."""
    key = F.regexp_replace(
        F.md5(F.hex("id")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    columns = {"level_0": F.col("id"), "row_index": F.col("id"), "date_uuid": key}
    return (
        spark.range(NUM_SALES, numPartitions=2)
        .withColumns(columns)
        .to(EXTRACT_SCHEMAS[extract_name])
    )


def measure_shuffle_bytes_per_sale(spark, job: Callable[[], object]) -> float:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    job()
    java_file_cls = spark._jvm.java.io.File
    return (
        sum(
            java_file_cls(str(file)).length()
            for file in list_shuffle_files() - files_before
        )
        / NUM_SALES
    )


def test_orphans_above_broadcast_limit_shuffle_only_affected_orders(spark, warehouse):
    order_table = OrderBook(warehouse)
    raw_df = extract(spark, ORDERS_EXTRACT)
    orphan_keys = {"date_uuid": raw_df.where("level_0 < 100").select("date_uuid")}
    uppercased_df = raw_df.withColumn("date_uuid", F.upper("date_uuid"))

    def write_orders() -> None:
        warehouse.commit(
            order_table.stage_extract(
                uppercased_df, orphan_keys, MAX_BROADCAST_ORPHANS + 1
            )
        )

    assert measure_shuffle_bytes_per_sale(spark, write_orders) < 5
    stored_df = warehouse.read(order_table.settled_table)
    assert stored_df.count() == NUM_SALES
    assert sorted(rows(stored_df.where("date_uuid IS NULL"), "level_0")) == [
        (n,) for n in range(100)
    ]


def test_upsert_does_not_shuffle_unchanged_rows(spark, warehouse):
    raw_df = extract(spark, SALE_TIMES.extract)
    warehouse.replace(SALE_TIMES.table, SALE_TIMES.build(raw_df))
    text = json.dumps([{"date_uuid": raw_df.first().date_uuid, "month": 2}])
    delivery_df = make_input_df(spark, "sale_time_files", [delivered(1, text)])
    upsert = Upsert(SALE_TIMES, SALE_TIME_FILES)

    assert (
        measure_shuffle_bytes_per_sale(
            spark, lambda: upsert.apply_delivery(warehouse, delivery_df)
        )
        < 20
    )
    outcome_counts_df = SALE_TIMES.read(warehouse).groupBy("outcome").count()
    assert dict(rows(outcome_counts_df)) == {"kept": NUM_SALES - 1, "updated": 1}


def test_reading_changed_orders_does_not_shuffle_unchanged_rows(spark, warehouse):
    order_table = OrderBook(warehouse)
    order_table.open_with(extract(spark, ORDERS_EXTRACT))
    changes = [
        change(1, 5, "delete", "2024-01-01"),
        change(2, 6, "update", "2024-01-01"),
    ]
    order_table.apply(make_input_df(spark, "order_feed", changes))
    orders_df = warehouse.read(ORDERS_TABLE)

    assert measure_shuffle_bytes_per_sale(spark, orders_df.collect) < 5
    assert sorted(rows(orders_df, "level_0")) == [
        (n,) for n in range(NUM_SALES) if n != 5
    ]
