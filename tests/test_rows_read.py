"""Test that jobs avoid redundant scans of large tables and still handle edge cases correctly."""

from __future__ import annotations

import json
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from tests.dirty_inputs import generate_dirty_tables
from tests.golden import extend_golden_tables
from tests.support import (
    row_multiset,
    change,
    sorted_column_values,
    delivered,
    frame,
    make_input_df,
    order,
    rows,
    measure_rows_read,
    sale_time,
    store,
    make_uuid,
    write_inputs,
)
from tillstar.incremental.orders import OrderBook
from tillstar.incremental.upserts import Upsert
from tillstar.operators.screens import semi_join_keys
from tillstar.plans import loads
from tillstar.plans.build import publish_star, read_extracts
from tillstar.plans.constraints import find_primary_key_violations
from tillstar.plans.dimensions import ORDERS_EXTRACT, SALE_TIMES
from tillstar.plans.runs import JobRun
from tillstar.reports.channels import (
    country_sales_by_store_type,
    sales_share_by_store_type,
)
from tillstar.reports.refresh import refresh_warehouse_and_reports
from tillstar.sources.deliveries import SALE_TIME_FILES
from tillstar.sources.storage import materialize

NUM_SALES = 20_000


def passes(spark, job: Callable[[], object]) -> int:
    """Run a job and return its rows read as a rounded number of full scans of NUM_SALES rows."""
    return round(measure_rows_read(spark, job) / NUM_SALES)


def test_keys_are_computed_once_for_prefilter_and_join(spark):
    keys_df = (
        materialize(spark.range(NUM_SALES))
        .select((F.col("id") % 7).alias("key"))
        .distinct()
    )
    assert passes(spark, semi_join_keys(frame(spark, key=[1, 9]), keys_df).collect) == 1


def test_primary_key_check_scans_valid_table_once(spark):
    sale_times_df = materialize(
        frame(spark, date_uuid=[make_uuid(n) for n in range(NUM_SALES)])
    )
    assert (
        passes(spark, find_primary_key_violations(sale_times_df, SALE_TIMES).collect)
        == 1
    )


def test_upsert_scans_dimension_once_for_key_lookup(spark, warehouse):
    extract_df = make_input_df(
        spark, SALE_TIMES.extract, [sale_time(n) for n in range(NUM_SALES)]
    )
    warehouse.replace(SALE_TIMES.table, SALE_TIMES.build(extract_df))
    # Synthetic sales with a duplicate key, a new key and a null key.
    keys = [make_uuid(1), make_uuid(1), make_uuid(NUM_SALES), None]
    text = json.dumps(
        [{"date_uuid": key, "month": month} for month, key in enumerate(keys, 2)]
    )
    files = [delivered(1, text), delivered(2, None), delivered(3, "[]")]
    delivery_df = make_input_df(spark, "sale_time_files", files)
    upsert = Upsert(SALE_TIMES, SALE_TIME_FILES)

    # One scan each to look up the incoming keys, copy the unchanged rows and validate the result.
    assert passes(spark, lambda: upsert.apply_delivery(warehouse, delivery_df)) == 3
    stored_df = SALE_TIMES.read(warehouse)
    assert row_multiset(stored_df, "outcome", "sale_month") == {
        ("kept", 1): NUM_SALES - 1,
        ("updated", 3): 1,
        ("inserted", 4): 1,
    }
    rejected_df = warehouse.read("dim_date_times_rejected")
    assert sorted(rows(rejected_df, "file_id", "reason")) == [
        (1, "bad_id"),
        (2, "unreadable"),
    ]


@pytest.mark.parametrize(("with_totals", "expected"), [(False, 0), (True, 1)])
def test_order_changes_scan_extract_only_for_totals(
    spark, warehouse, with_totals, expected
):
    order_table = OrderBook(warehouse)
    order_table.open_with(make_input_df(spark, ORDERS_EXTRACT, [order()] * NUM_SALES))
    if with_totals:
        order_table.keep_store_totals()
    changes = [
        change(1, 5, "delete", "2024-01-01"),
        change(2, 6, "update", "2024-01-01"),
    ]
    delivery_df = make_input_df(spark, "order_feed", changes * 2)

    assert passes(spark, lambda: order_table.apply(delivery_df)) == expected
    assert row_multiset(order_table.live_orders(), "last_change_id") == {
        (None,): NUM_SALES - 2,
        (2,): 1,
    }


def test_compacted_change_with_null_id_supersedes_older_change(spark, warehouse):
    order_table = OrderBook(warehouse)
    order_table.open_with(make_input_df(spark, ORDERS_EXTRACT, [order()]))
    newer_change = change(None, 0, "update", "2024-01-05", product_quantity=7)
    order_table.apply(make_input_df(spark, "order_feed", [newer_change]))
    order_table.settle()
    late_changes = [
        change(1, 0, "delete", "2024-01-04"),
        change(2, None, "insert", "2024-01-04"),
    ]
    order_table.apply(make_input_df(spark, "order_feed", late_changes))
    assert row_multiset(order_table.live_orders(), "level_0", "product_quantity") == {
        (0, 7): 1,
        (None, 1): 1,
    }


def test_five_order_reports_share_three_scans(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", **extend_golden_tables(raw_orders=[order()] * NUM_SALES)
    )
    run = JobRun(warehouse, "refresh_warehouse_and_reports", input_dir)
    publish_star(warehouse, read_extracts(spark, input_dir), marks=run.mark("star"))
    root = warehouse.root.uri
    assert (
        passes(spark, lambda: refresh_warehouse_and_reports(spark, input_dir, root))
        == 3
    )


@pytest.mark.parametrize("inputs", ["odd", "dirty", "empty"])
def test_reports_from_shared_totals_match_standalone_reports(
    spark, warehouse, tmp_path, inputs
):
    # Synthetic stores with a null type, a null country, or only sales missing a price or quantity.
    edge_case_tables = extend_golden_tables(
        raw_stores=[
            store("s5", country_code="DE", store_type=None),
            store("s6", country_code=None, store_type="Stall"),
            store("s7", country_code="DE", store_type="Kiosk"),
            store("s8", store_type="Kiosk"),
        ],
        raw_orders=[
            *(order(1, code) for code in ("s5", "s5", "s6", "s8", "unknown", None)),
            *(order(1, "s7", code) for code in ("p3", "unknown", None)),
            order(1, "s7", quantity=None),
        ],
    )
    tables = {
        "odd": edge_case_tables,
        "dirty": generate_dirty_tables(seed=4),
        "empty": {},
    }[inputs]
    root = warehouse.root.uri
    refresh_warehouse_and_reports(spark, write_inputs(tmp_path / "in", **tables), root)
    for report in (sales_share_by_store_type, country_sales_by_store_type):
        stored_df = warehouse.read(report.__name__)
        standalone_df = report(spark, root)
        assert (stored_df.dtypes, row_multiset(stored_df)) == (
            standalone_df.dtypes,
            row_multiset(standalone_df),
        )


def load_lines(warehouse, input_dir, product_lines: list[str], sale_lines: list[str]):
    catalogue_path = input_dir / "catalogue.csv"
    sale_times_path = input_dir / "times.json"
    catalogue_path.write_text(
        "\n".join(["row_index,uuid,product_code", *product_lines])
    )
    sale_times_path.write_text("\n".join(sale_lines))
    return loads.load_large_files(
        warehouse.spark, str(catalogue_path), str(sale_times_path), warehouse.root.uri
    )


def test_large_file_with_malformed_lines_is_parsed_once(spark, warehouse, tmp_path):
    sale_lines = [
        json.dumps({"row_index": n, "date_uuid": make_uuid(n)})
        for n in range(NUM_SALES)
    ]
    # Truncate every 1000th line to simulate corrupt records.
    sale_lines[::1000] = [line[:20] for line in sale_lines[::1000]]
    assert passes(spark, lambda: load_lines(warehouse, tmp_path, [], sale_lines)) == 1
    load_layer = loads.get_load_layer(warehouse)
    assert sorted_column_values(
        load_layer.read("dim_date_times_unreadable"), "raw_text"
    ) == sorted(sale_lines[::1000])
    assert load_layer.read("dim_date_times").count() == NUM_SALES - len(
        sale_lines[::1000]
    )


def test_edge_case_lines_are_loaded_dropped_or_quarantined(warehouse, tmp_path):
    # Synthetic lines: duplicate, missing a row index or key, invalid ID, empty and malformed.
    malformed_lines = [
        "1,short",
        "1,short",
        f"4,{make_uuid(4)},p4,long",
        f'5,{make_uuid(5)},"open',
    ]
    product_lines = [
        f"0,{make_uuid(0)},p0",
        f"0,{make_uuid(0)},p0",
        f",{make_uuid(1)},p1",
        "2,bad,p2",
        ",,",
        "",
        *malformed_lines,
    ]
    sale_line = json.dumps({"row_index": 0, "date_uuid": make_uuid(0)})
    sale_lines = [
        sale_line,
        sale_line,
        "{}",
        '{"date_uuid": null}',
        "",
        "null",
        "[",
        " ",
    ]
    load_layer = loads.get_load_layer(warehouse)

    result_df = load_lines(warehouse, tmp_path, product_lines, sale_lines)
    assert row_multiset(result_df, "row_index", "product_code") == {
        (0, "p0"): 2,
        (None, "p1"): 1,
        (0, None): 2,
    }
    assert sorted_column_values(load_layer.read("dim_products"), "product_code") == [
        "p0",
        "p0",
        "p1",
    ]
    assert load_layer.read("dim_date_times").columns == [
        "row_index",
        *SALE_TIMES.columns,
    ]
    assert sorted_column_values(
        load_layer.read("dim_date_times_unreadable"), "raw_text"
    ) == [" ", "[", "null"]
    files, texts = zip(*rows(load_layer.read("dim_products_unreadable")))
    assert sorted(texts) == sorted(malformed_lines)
    assert all(file.endswith("/catalogue.csv") for file in files)

    assert load_lines(warehouse, tmp_path, [], []).isEmpty()
    assert all(load_layer.read(table).isEmpty() for table in load_layer.tables())


def test_line_based_and_other_loads_overwrite_each_other(spark, warehouse, tmp_path):
    # Each synthetic file has one product and one malformed line.
    files = [delivered(1, f"product_code,uuid\ndelivered,{make_uuid(0)}\ntorn")]
    input_dir = write_inputs(
        tmp_path / "in", **extend_golden_tables(product_files=files)
    )
    load_layer = loads.get_load_layer(warehouse)
    root = warehouse.root.uri

    def read_loaded_and_quarantined() -> tuple[list, list]:
        codes = sorted_column_values(
            loads.PRODUCT_LOAD.read_with_origin(load_layer), "product_code"
        )
        return codes, sorted_column_values(
            load_layer.read("dim_products_unreadable"), "raw_text"
        )

    loads.load_products_from_csv(spark, input_dir, root)
    load_lines(warehouse, tmp_path, [f"0,{make_uuid(0)},exported", "cut"], [])
    assert read_loaded_and_quarantined() == (["exported"], ["cut"])
    loads.load_products_from_extract(spark, input_dir, root)
    assert read_loaded_and_quarantined() == (["p1", "p2", "p3"], ["cut"])
    loads.load_products_from_csv(spark, input_dir, root)
    assert read_loaded_and_quarantined() == (["delivered"], ["torn"])
    assert "dim_products_lines" not in load_layer.tables()
