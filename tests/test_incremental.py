"""Test that incremental merges are idempotent and independent of delivery batching and order."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.dirty_inputs import generate_dirty_tables
from tests.golden import build_golden_tables, extend_golden_tables
from tests.support import (
    Stopped,
    assert_same_table,
    row_multiset,
    change,
    delivered,
    make_input_df,
    order,
    rows,
    run_sql,
    sale_time,
    inject_failure_before_commit,
    make_uuid,
    write_inputs,
)
from tillstar.incremental import history, orders, sale_times, sql, star, upserts
from tillstar.plans.build import build_star_schema
from tillstar.plans.dimensions import ORDERS_PER_BLOCK, SALE_TIMES
from tillstar.reports.channels import online_vs_offline
from tillstar.reports.months import sales_by_month
from tillstar.schemas import DELIVERY_SCHEMAS
from tillstar.sources.deliveries import SALE_TIME_FILES
from tillstar.streaming.intake import stream_load_orders


@pytest.fixture
def book(warehouse) -> orders.OrderBook:
    return orders.OrderBook(warehouse)


def snapshot_warehouse(warehouse) -> dict[str, Counter]:
    tables = {name: warehouse.read(name) for name in warehouse.tables()}
    return {name: row_multiset(df, *sorted(df.columns)) for name, df in tables.items()}


@pytest.mark.parametrize(
    ("job", "source", "expected"),
    [
        (orders.merge_order_feed, "order_feed", sql.MERGE_ORDER_FEED_SQL),
        (orders.refresh_store_totals, "order_feed", sql.REFRESH_STORE_TOTALS_SQL),
        (upserts.merge_product_files, "product_files", sql.MERGE_PRODUCT_FILES_SQL),
        (upserts.merge_card_pages, "card_pages", sql.MERGE_CARD_PAGES_SQL),
        (history.store_history, "store_responses", sql.STORE_HISTORY_SQL),
    ],
    ids=["orders", "totals", "products", "cards", "history"],
)
def test_out_of_order_and_replayed_deliveries(
    spark, warehouse, tmp_path, job, source, expected
):
    tables = generate_dirty_tables(seed=3)
    options = {"deliveries": 1} if "deliveries" in job.__annotations__ else {}

    def run_batch(batch: int):
        data = write_inputs(
            tmp_path / str(batch), **{**tables, source: tables[source][batch::3]}
        )
        return job(spark, data, warehouse.root.uri, **options)

    for batch in (2, 0, 1):
        result_df = run_batch(batch)
    assert_same_table(
        result_df.toArrow(), run_sql(write_inputs(tmp_path / "all", **tables), expected)
    )

    before = snapshot_warehouse(warehouse)
    run_batch(2)
    assert snapshot_warehouse(warehouse) == before


@pytest.mark.parametrize("settled", [False, True])
def test_late_change_does_not_overwrite_newer_update_or_delete(
    spark, warehouse, book, settled
):
    def apply_changes(*changes):
        book.apply(make_input_df(spark, "order_feed", list(changes)))
        if settled:
            book.settle()
        return sorted(rows(book.live_orders(), "level_0", "last_change_id"))

    book.open_with(make_input_df(spark, "raw_orders", [order(), order()]))
    newer = change(1, 0, "delete", "2024-01-05"), change(2, 1, "update", "2024-01-05")
    older = change(3, 0, "update", "2024-01-04"), change(0, 1, "delete", "2024-01-05")
    assert apply_changes(*newer) == [(1, 2)]
    version = warehouse.version()
    assert apply_changes(*older) == [(1, 2)]
    assert warehouse.version() == version
    assert apply_changes(change(4, 0, "update", "2024-01-05")) == [(0, 4), (1, 2)]


def test_failed_merge_leaves_orders_and_totals_unchanged(
    spark, warehouse, book, monkeypatch
):
    book.open_with(make_input_df(spark, "raw_orders", [order()]))
    book.keep_store_totals()
    before = snapshot_warehouse(warehouse)
    changes_df = make_input_df(
        spark, "order_feed", [change(0, 1, "insert", "2024-01-01")]
    )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, book.recent_table)
        book.apply(changes_df)
    assert snapshot_warehouse(warehouse) == before

    book.apply(changes_df)
    assert rows(book.store_totals()) == [("s1", 2, 2, 1, 1)]


def test_compaction_triggers_at_threshold_and_rewrites_only_affected_partitions(
    spark, warehouse, book, monkeypatch
):
    def insert_and_list_files(order_id: int) -> set[str]:
        changes = [change(order_id, order_id, "insert", "2024-01-01")]
        book.apply(make_input_df(spark, "order_feed", changes))
        return set(warehouse.read(book.settled_table).inputFiles())

    monkeypatch.setattr(orders, "SETTLE_MIN_ROWS", 0)
    initial_orders = [order(level_0=block * ORDERS_PER_BLOCK) for block in range(6)]
    book.open_with(make_input_df(spark, "raw_orders", initial_orders))
    initial_files = set(warehouse.read(book.settled_table).inputFiles())

    assert insert_and_list_files(1) == initial_files
    assert len(insert_and_list_files(2) & initial_files) == 5
    assert book.recent_table not in warehouse.tables()
    assert book.live_orders().count() == 8


def test_compaction_between_deliveries_preserves_orders_and_totals(
    spark, book, tmp_path
):
    tables = generate_dirty_tables(seed=8)
    book.open_with(make_input_df(spark, "raw_orders", tables["raw_orders"]))
    book.keep_store_totals()
    for batch in (1, 0):
        book.apply(make_input_df(spark, "order_feed", tables["order_feed"][batch::2]))
        book.settle()
    data = write_inputs(tmp_path / "all", **tables)
    assert_same_table(
        book.live_orders().toArrow(), run_sql(data, sql.MERGE_ORDER_FEED_SQL)
    )
    assert_same_table(
        book.store_totals().toArrow(), run_sql(data, sql.REFRESH_STORE_TOTALS_SQL)
    )


def test_late_sale_times_and_new_prices_update_published_star_schema(
    spark, warehouse, tmp_path
):
    sales = [
        {"date_uuid": make_uuid(99).upper(), "month": "4"},
        {"date_uuid": make_uuid(99), "month": 5},
        {"date_uuid": make_uuid(1), "month": "12"},
    ]
    prices_csv = f"product_code,uuid,product_price\np1,{make_uuid(0)},£3\np1,bad,£4\n"
    data = write_inputs(
        tmp_path / "in",
        **build_golden_tables(),
        sale_time_files=[delivered(1, json.dumps(sales))],
        product_files=[delivered(1, prices_csv)],
    )
    root = warehouse.root.uri
    build_star_schema(spark, data, root)
    unaffected = row_multiset(
        warehouse.read("dim_orders").where("level_0 <> 6"), "level_0", "date_uuid"
    )

    relinked_df = sale_times.relink_late_sale_times(spark, data, root)
    assert rows(relinked_df) == [(6, make_uuid(99), 1, None, 5, None)]
    assert row_multiset(warehouse.read("dim_orders"), "level_0", "date_uuid") == {
        **unaffected,
        (6, make_uuid(99)): 1,
    }
    assert set(
        row_multiset(warehouse.read("dim_date_times"), "date_uuid").values()
    ) == {1}
    before = snapshot_warehouse(warehouse)
    sale_times.relink_late_sale_times(spark, data, root)
    assert snapshot_warehouse(warehouse) == before

    upserts.merge_product_files(spark, data, root)
    assert rows(warehouse.read("dim_products_rejected"), "record_no", "reason") == [
        (2, "bad_id")
    ]
    assert rows(sales_by_month(spark, root)) == [
        (1, 52.0),
        (2, 50.0),
        (3, 6.0),
        (5, 6.0),
    ]


def test_reports_and_views_include_streamed_and_merged_orders(
    spark, warehouse, book, tmp_path
):
    feed = [
        change(
            1,
            50,
            "insert",
            "2024-01-01",
            product_quantity=10,
            user_uuid=make_uuid(1).upper(),
        ),
        change(2, 51, "insert", "2024-01-01", date_uuid=make_uuid(98)),
        change(3, 1, "delete", "2024-01-02"),
    ]
    data = write_inputs(tmp_path / "in", **extend_golden_tables(order_feed=feed))
    root = warehouse.root.uri

    def query_report_and_counts() -> tuple[list, list]:
        warehouse.register_views(["dim_orders"])
        count_exprs = (
            "count(*), count(DISTINCT level_0), count(date_uuid), count(user_uuid)"
        )
        report = sorted(rows(online_vs_offline(spark, root)))
        return report, rows(spark.sql(f"SELECT {count_exprs} FROM dim_orders"))

    build_star_schema(spark, data, root)
    stream_load_orders(spark, data, root)
    assert query_report_and_counts() == (
        [("Offline", 18, 5), ("Web", 17, 4)],
        [(9, 9, 7, 8)],
    )
    orders.merge_order_feed(spark, data, root)
    expected_after_merge = ([("Offline", 17, 4), ("Web", 17, 4)], [(8, 8, 6, 7)])
    assert query_report_and_counts() == expected_after_merge
    book.settle()
    assert query_report_and_counts() == expected_after_merge


def test_relinking_rewrites_only_orphan_orders_and_reports_each_once(
    spark, warehouse, tmp_path
):
    files = [delivered(1, json.dumps([{"date_uuid": make_uuid(99)}]))]
    data = write_inputs(tmp_path / "in", **extend_golden_tables(sale_time_files=files))
    for _ in range(2):
        build_star_schema(spark, data, warehouse.root.uri)
        initial_files = set(warehouse.read("dim_orders").inputFiles())
        relinked_df = sale_times.relink_late_sale_times(spark, data, warehouse.root.uri)
        assert rows(relinked_df, "level_0") == [(6,)]
        (rewritten_file,) = initial_files - set(
            warehouse.read("dim_orders").inputFiles()
        )
        assert "state=waiting" in rewritten_file


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    raw_df = make_input_df(spark, SALE_TIMES.extract, [sale_time(1), sale_time(2)])
    warehouse.replace(SALE_TIMES.table, SALE_TIMES.build(raw_df))
    upsert = upserts.Upsert(SALE_TIMES, SALE_TIME_FILES)

    def upsert_and_get_rewritten_keys(month: int, *sale_ids: int) -> set[str]:
        payload = json.dumps(
            [{"date_uuid": make_uuid(sale_id), "month": month} for sale_id in sale_ids]
        )
        delivery_df = make_input_df(
            spark, "sale_time_files", [delivered(month, payload)]
        )
        before = rows(
            warehouse.read(SALE_TIMES.table).selectExpr(
                "date_uuid", "input_file_name()"
            )
        )
        upsert.apply_delivery(warehouse, delivery_df)
        current_files = warehouse.read(SALE_TIMES.table).inputFiles()
        return {key for key, file in before if file not in current_files}

    assert upsert_and_get_rewritten_keys(2, 3, 4) == {make_uuid(1), make_uuid(2)}
    assert upsert_and_get_rewritten_keys(3, 5) == set()
    assert upsert_and_get_rewritten_keys(4, 3) == {make_uuid(3), make_uuid(4)}
    assert upsert_and_get_rewritten_keys(2, 3) == {make_uuid(3)}
    assert upsert_and_get_rewritten_keys(5, 1) == {make_uuid(1), make_uuid(2)}
    assert sorted(
        rows(SALE_TIMES.read(warehouse), "date_uuid", "sale_month", "outcome")
    ) == [
        (make_uuid(1), 5, "updated"),
        (make_uuid(2), 1, "kept"),
        (make_uuid(3), 4, "inserted"),
        (make_uuid(4), 2, "inserted"),
        (make_uuid(5), 3, "inserted"),
    ]


def test_star_update_is_atomic_idempotent_and_independent_of_batching(
    spark, warehouse, tmp_path, monkeypatch
):
    tables = generate_dirty_tables(seed=3)
    data = write_inputs(tmp_path / "in", **tables)
    root = warehouse.root.uri
    all_deliveries = {
        name: make_input_df(spark, name, tables[name]) for name in DELIVERY_SCHEMAS
    }
    build_star_schema(spark, data, root)
    version = warehouse.version()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, "dim_products")
        star.apply_deliveries(warehouse, all_deliveries)
    assert warehouse.version() == version

    result_df = star.update_star_from_deliveries(spark, data, root, updates=3)
    assert_same_table(
        result_df.toArrow(), run_sql(data, sql.UPDATE_STAR_FROM_DELIVERIES_SQL)
    )
    before = snapshot_warehouse(warehouse)
    star.apply_deliveries(warehouse, all_deliveries)
    assert snapshot_warehouse(warehouse) == before
