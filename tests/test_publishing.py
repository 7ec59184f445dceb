"""Test the output and failure recovery of the loads, star schema build, checks and mart."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.dirty_inputs import generate_dirty_tables
from tests.golden import build_golden_tables, extend_golden_tables
from tests.support import (
    Stopped,
    row_multiset,
    card,
    sorted_column_values,
    delivered,
    order,
    product,
    rows,
    sale_time,
    fetch_sql_rows,
    inject_failure_before_commit,
    store,
    make_uuid,
    user,
    write_inputs,
)
from tillstar.plans import build, loads, mart
from tillstar.plans.constraints import ConstraintError
from tillstar.plans.dimensions import DIMENSIONS, Dimension
from tillstar.plans.runs import JobRun
from tillstar.plans.sql import LOAD_ALL_SOURCES_SQL
from tillstar.quality import checks, dirt
from tillstar.reports.channels import online_vs_offline
from tillstar.reports.refresh import STANDARD_REPORTS, refresh_warehouse_and_reports
from tillstar.reports.stores import stores_by_country
from tillstar.sources.warehouse import Warehouse


def get_files_by_table(warehouse) -> dict[str, set[str]]:
    return {
        table: set(warehouse.read(table).inputFiles()) for table in warehouse.tables()
    }


def test_interrupted_load_resumes_and_next_run_reloads_all_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = write_inputs(tmp_path / "in", **generate_dirty_tables(seed=2))
    load_layer = loads.get_load_layer(warehouse)
    expected = sorted(fetch_sql_rows(input_dir, LOAD_ALL_SOURCES_SQL))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, "dim_products")
        loads.load_all_sources(spark, input_dir, warehouse.root.uri)
    committed_files = get_files_by_table(load_layer)
    assert "dim_products" not in committed_files

    assert (
        sorted(rows(loads.load_all_sources(spark, input_dir, warehouse.root.uri)))
        == expected
    )
    assert committed_files.items() <= get_files_by_table(load_layer).items()

    assert (
        sorted(rows(loads.load_all_sources(spark, input_dir, warehouse.root.uri)))
        == expected
    )
    assert get_files_by_table(load_layer)["dim_users"] != committed_files["dim_users"]
    quarantine_tables = [
        table for table in load_layer.tables() if table.endswith("_unreadable")
    ]
    assert len(quarantine_tables) == 4
    assert not any(load_layer.read(table).isEmpty() for table in quarantine_tables)


def test_run_resumes_only_from_same_source(warehouse):
    warehouse.commit(marks=JobRun(warehouse, "job", "monday").mark("step"))
    assert JobRun(warehouse, "job", "monday").is_done("step")
    assert not JobRun(warehouse, "job", "monday").is_done("other step")
    assert not JobRun(warehouse, "job", "tuesday").is_done("step")


def test_load_orders_fails_if_column_to_drop_is_missing(spark, tmp_path):
    input_dir = write_inputs(tmp_path, raw_orders=[order()])
    path = tmp_path / "raw_orders.parquet"
    pq.write_table(pq.read_table(path).drop_columns("col_1"), path)
    with pytest.raises(ValueError, match="col_1"):
        loads.load_orders(spark, input_dir)


def test_reports_reject_loaded_tables_without_primary_key(spark, warehouse, tmp_path):
    loads.load_stores_from_api(spark, write_inputs(tmp_path / "in"), warehouse.root.uri)
    with pytest.raises(ValueError, match="no primary key"):
        stores_by_country(spark, warehouse.root.uri)


def test_build_accounts_for_all_rows_and_records_all_violations(
    spark, warehouse, tmp_path
):
    tables = extend_golden_tables(
        raw_users=[
            user(1, first_name="x" * 41),
            user(2, first_name="NULL"),
            user(3, user_uuid="z" * 36),
        ],
        raw_cards=[card("????")],
        raw_products=[product("p4", weight="3lb")],
        raw_stores=[store("s5", latitude="52,5"), store(None, locality="Town")],
        raw_orders=[
            order(1, "s9", "p1", 40_000, user_uuid=make_uuid(2), card_number="02")
        ],
    )
    build.build_star_schema(
        spark, write_inputs(tmp_path / "in", **tables), warehouse.root.uri
    )

    assert set(rows(warehouse.read("violations"))) == {
        ("dim_users", "first_name", "length", "x" * 41, 1, "error"),
        ("dim_users", "user_uuid", "type", "z" * 36, 1, "error"),
        ("dim_users", "user_uuid", "source_key", None, 1, "error"),
        ("dim_users", "user_uuid", "source_key", make_uuid(1), 1, "error"),
        ("dim_card_details", "card_number", "source_key", None, 1, "error"),
        ("dim_store_details", "latitude", "type", "52,5", 1, "error"),
        ("dim_store_details", "store_code", "source_key", None, 1, "error"),
        ("dim_products", "weight", "type", "3lb", 1, "warning"),
        ("dim_orders", "product_quantity", "type", "40000", 1, "error"),
        ("dim_orders", "date_uuid", "nulled_key", None, 1, "warning"),
        ("dim_orders", "user_uuid", "nulled_key", None, 1, "warning"),
        ("dim_orders", "card_number", "foreign_key", "02", 1, "error"),
        ("dim_orders", "store_code", "foreign_key", "s9", 1, "warning"),
    }
    rejected_rows = rows(warehouse.read("dim_users_set_aside"), "row_index", "reason")
    assert sorted(rejected_rows) == [
        (0, "superseded"),
        (2, "no_name"),
        (3, "malformed_key"),
    ]
    for dimension in DIMENSIONS:
        outputs = (dimension.table, f"{dimension.table}_set_aside")
        assert sum(warehouse.read(name).count() for name in outputs) == len(
            tables[dimension.extract]
        )


def test_strict_build_publishes_only_valid_star_schema(spark, warehouse, tmp_path):
    valid_dir = write_inputs(
        tmp_path / "sound", **extend_golden_tables(raw_orders=[order(1, "s9", "p9")])
    )
    build.build_star_schema(spark, valid_dir, warehouse.root.uri, strict=True)
    published_files = {
        table: get_files_by_table(warehouse)[table] for table in build.STAR_TABLES
    }

    invalid_dir = write_inputs(
        tmp_path / "broken",
        **extend_golden_tables(raw_orders=[order(card_number="02")]),
    )
    with pytest.raises(ConstraintError, match="card_number") as exc_info:
        build.build_star_schema(spark, invalid_dir, warehouse.root.uri, strict=True)
    assert "02" not in str(exc_info.value)
    assert published_files.items() <= get_files_by_table(warehouse).items()
    assert "02" in sorted_column_values(warehouse.read("violations"), "value")


def test_duplicate_primary_key_blocks_publishing(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(Dimension, "build", Dimension.typed_rows)
    input_dir = write_inputs(tmp_path / "in", raw_cards=[card("01"), card("?01")])
    with pytest.raises(ConstraintError, match="primary_key"):
        build.publish_card_dimension(spark, input_dir, warehouse.root.uri)
    assert "dim_card_details" not in warehouse.tables()


def test_resumed_refresh_reuses_star_schema_and_completes_reports(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = write_inputs(tmp_path / "in", **build_golden_tables())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, "sales_by_month")
        refresh_warehouse_and_reports(spark, input_dir, warehouse.root.uri)
    committed_files = get_files_by_table(warehouse)

    summary = rows(refresh_warehouse_and_reports(spark, input_dir, warehouse.root.uri))
    assert committed_files.items() < get_files_by_table(warehouse).items()
    assert len(summary) == len(STANDARD_REPORTS)
    assert {
        ("sales_by_month", 3, 105.0),
        ("sales_share_by_store_type", 3, 110.0),
    } < set(summary)
    assert rows(spark.sql("SELECT count(*), count(date_uuid) FROM dim_orders")) == [
        (7, 6)
    ]


@pytest.mark.parametrize(
    ("check", "flaw"),
    [
        (checks.check_column_types, {"raw_users": [user(2, join_date="2021-02-30")]}),
        (checks.check_value_lengths, {"raw_cards": [card("1" * 31)]}),
        (checks.check_primary_keys, {"raw_cards": [card("01"), card("0 1")]}),
        (checks.check_foreign_keys, {"raw_orders": [order(None, card_number="02")]}),
    ],
)
def test_strict_checks(spark, tmp_path, check, flaw):
    unknown_store_and_product = write_inputs(
        tmp_path / "sound", raw_orders=[order(None)]
    )
    check(spark, unknown_store_and_product, strict=True)
    with pytest.raises(ConstraintError):
        check(spark, write_inputs(tmp_path / "flawed", **flaw), strict=True)


def test_quarantine_preserves_all_columns_of_dropped_rows(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", raw_cards=[card("01"), card("?2", card_provider="NULL")]
    )
    dirt.quarantine_dropped_rows(spark, input_dir, warehouse.root.uri)
    assert rows(warehouse.read("raw_cards_quarantine")) == [
        (1, "?2", "01/30", "NULL", None, "no_provider")
    ]


def test_join_fan_out_blocks_mart_publishing(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(Dimension, "build", Dimension.typed_rows)
    input_dir = write_inputs(
        tmp_path / "in", **extend_golden_tables(raw_stores=[store("s4")])
    )
    with pytest.raises(ConstraintError, match="read 7 orders but wrote 8 rows"):
        mart.publish_sales_mart(spark, input_dir, warehouse.root.uri)
    assert warehouse.tables() == []


def test_republishing_month_leaves_other_partitions_unchanged(
    spark, warehouse, tmp_path
):
    root = warehouse.root.uri
    mart.publish_sales_mart(
        spark, write_inputs(tmp_path / "old", **build_golden_tables()), root
    )
    files_before = get_files_by_table(warehouse)[mart.MART_TABLE]
    assert len(warehouse.partitions(mart.MART_TABLE)) == 4

    new_orders = [order(6), order(None)]
    updated_tables = extend_golden_tables(
        raw_sale_times=[sale_time(5, "2021-1-9")], raw_orders=new_orders
    )
    input_dir = write_inputs(tmp_path / "new", **updated_tables)
    for year, month in [(2021, 1), (2021, 2), (None, None)]:
        mart.republish_mart_month(spark, input_dir, root, year, month)

    assert row_multiset(warehouse.read(mart.MART_TABLE), *mart.PERIOD) == {
        (2021, 1): 5,
        (2022, 3): 1,
        (None, None): 2,
    }
    (unchanged_file,) = files_before & get_files_by_table(warehouse)[mart.MART_TABLE]
    assert "/sale_year=2022/sale_month=3/" in unchanged_file


def test_orders_move_into_and_out_of_republished_month(spark, warehouse, tmp_path):
    sale_times = [
        {"date_uuid": make_uuid(99), "year": 2021, "month": 1},
        {"date_uuid": make_uuid(2), "year": 2021, "month": 2},
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        **build_golden_tables(),
        sale_time_files=[delivered(1, json.dumps(sale_times))],
        product_files=[
            delivered(1, f"product_code,uuid,product_price\np1,{make_uuid(0)},£3")
        ],
    )
    root = warehouse.root.uri
    mart.publish_sales_mart(spark, input_dir, root)
    files_before = get_files_by_table(warehouse)[mart.MART_TABLE]

    result_df = mart.republish_mart_month(spark, input_dir, root, 2021, 1)
    assert sorted(rows(result_df, "level_0", "sale_month", "price", "outcome")) == [
        (0, 1, 3, "refreshed"),
        (1, 2, 10, "moved_out"),
        (2, 1, 10, "refreshed"),
        (3, 1, None, "refreshed"),
        (4, 2, 10, "kept"),
        (5, 3, 2.5, "kept"),
        (6, 1, 3, "moved_in"),
    ]
    assert len(files_before & get_files_by_table(warehouse)[mart.MART_TABLE]) == 2
    rerun_df = mart.republish_mart_month(spark, input_dir, root, 2021, 1)
    assert row_multiset(rerun_df.drop("outcome")) == row_multiset(
        result_df.drop("outcome")
    )


def test_star_from_loads_matches_direct_build_and_ignores_later_load(
    spark, warehouse, tmp_path
):
    input_dir = write_inputs(tmp_path / "in", **generate_dirty_tables(seed=2))
    root = warehouse.root.uri
    direct_warehouse = Warehouse(spark, str(tmp_path / "direct"))
    loads.load_all_sources(spark, input_dir, root)
    build.build_star_from_loads(spark, str(tmp_path / "not read"), root)
    build.build_star_from_sources(spark, input_dir, direct_warehouse.root.uri)
    for dim in DIMENSIONS:
        assert row_multiset(dim.read(warehouse), *dim.columns) == row_multiset(
            dim.read(direct_warehouse), *dim.columns
        )
    assert row_multiset(warehouse.read("dim_orders")) == row_multiset(
        direct_warehouse.read("dim_orders")
    )

    report = row_multiset(online_vs_offline(spark, root))
    loads.load_orders(
        spark, write_inputs(tmp_path / "later", raw_orders=[order()]), root
    )
    assert report and row_multiset(online_vs_offline(spark, root)) == report


def test_large_files_are_split_and_columns_are_matched_by_name(
    spark, warehouse, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    catalogue_dir = tmp_path / "catalogue"
    sale_times_path = tmp_path / "times.json"
    catalogue_dir.mkdir()
    records = [f'{n},{make_uuid(n)},p{n}," Mug, ""é"" \\ "' for n in range(300)]
    malformed_lines = ["1,too few", f'1,{make_uuid(1)},p1,"open']
    lines = ["row_index,uuid,product_code,product_name", *malformed_lines, *records]
    (catalogue_dir / "a.csv").write_text("\r\n".join(lines), "utf-8")
    (catalogue_dir / "b.csv").write_text(
        f"product_code,row_index,uuid\nlast,300,{make_uuid(0)}\n"
    )
    sale_lines = [
        json.dumps({"row_index": n, "date_uuid": make_uuid(n), "year": 2024})
        for n in range(200)
    ]
    sale_times_path.write_text("\n".join(['{"row_index": 1, "date_', *sale_lines]))

    result_df = loads.load_large_files(
        spark, str(catalogue_dir), str(sale_times_path), warehouse.root.uri
    )
    assert sorted(
        rows(result_df, "table_name", "row_index", "product_name", "sale_year")
    ) == [
        *(("dim_date_times", n, None, 2024) for n in range(200)),
        *(("dim_products", n, ' Mug, "é" \\ ', None) for n in range(300)),
        ("dim_products", 300, None, None),
    ]
    load_layer = loads.get_load_layer(warehouse)
    assert sorted_column_values(
        load_layer.read("dim_products_unreadable"), "raw_text"
    ) == sorted(malformed_lines)
    assert load_layer.read("dim_date_times_unreadable").count() == 1
    assert len(load_layer.read("dim_date_times").inputFiles()) > 1
