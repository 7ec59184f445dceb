"""Check jobs against hand-computed results on synthetic rows with ties, nulls and boundaries."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    row_multiset,
    card,
    delivered,
    order,
    product,
    sale_time,
    store,
    make_uuid,
    user,
    write_inputs,
)
from tillstar.jobs import discover_jobs

JOBS = discover_jobs()
WEB_STORE = store("web", store_type="Web Portal")


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks all or selected columns."""

    def assert_job_output(
        job: str, expected: list[tuple], *columns: str, **tables: list[dict]
    ) -> None:
        result_df = JOBS[job](spark, write_inputs(tmp_path / job, **tables))
        assert row_multiset(result_df, *columns) == Counter(expected)

    return assert_job_output


def test_sales_rollup(expect):
    expect(
        "sales_rollup",
        [
            (0, None, None, None, 2, 3.0),
            *[(1, "GB", None, None, 1, 3.0), (1, None, None, None, 1, None)],
            *[(2, "GB", "Local", None, 1, 3.0), (2, None, "Local", None, 1, None)],
            *[(3, "GB", "Local", "s1", 1, 3.0), (3, None, "Local", "s2", 1, None)],
        ],
        raw_stores=[store("s1"), store("s2", country_code="N/A")],
        raw_products=[product("p1")],
        raw_orders=[order(quantity=3), order(1, "s2", quantity=None), order(1, "s9")],
    )


def test_monthly_sales_growth(expect):
    quantity_by_month = {
        "2020-1": 4,
        "2020-2": 0,
        "2021-1": 6,
        "2021-2": 1,
        "2021-3": None,
        "2023-1": 5,
    }
    expect(
        "monthly_sales_growth",
        [
            *[(2020, 1, 4.0, 4.0, None), (2020, 2, 0.0, 4.0, None)],
            *[
                (2021, 1, 6.0, 6.0, 1.5),
                (2021, 2, 1.0, 7.0, None),
                (2021, 3, None, 7.0, None),
            ],
            (2023, 1, 5.0, 5.0, None),
        ],
        raw_products=[product("p1")],
        raw_sale_times=[
            sale_time(n, f"{m}-1")
            for n, m in enumerate([*quantity_by_month, "2021-13"])
        ],
        raw_orders=[
            order(n, quantity=q) for n, q in enumerate([*quantity_by_month.values(), 9])
        ],
    )


def test_store_sales_per_employee(expect):
    staff_counts = {"a": "8", "b": "J16", "c": "3", "d": "0"}
    expect(
        "store_sales_per_employee",
        [
            *[("a", "GB", 8, 1.0, 0.13, 1), ("b", "GB", 16, 2.0, 0.13, 1)],
            *[("c", "GB", 3, 0.0, 0.0, 3), ("d", "GB", 0, 1.0, None, None)],
        ],
        raw_stores=[
            store(code, staff_numbers=count) for code, count in staff_counts.items()
        ],
        raw_products=[product("p1")],
        raw_orders=[order(1, code) for code in "abbd"],
    )


def test_orders_on_expired_cards(expect):
    expect(
        "orders_on_expired_cards",
        [(1, "01", "Acme", "12/20", 2021, 1, 1)],
        raw_cards=[card("?01", expiry_date="12/20"), card("02", expiry_date="13/19")],
        raw_sale_times=[sale_time(1, "2020-12-31"), sale_time(2, "2021-1-99")],
        raw_orders=[
            order(n, card_number=number)
            for n, number in [(1, "01"), (2, "01"), (2, "?01"), (2, "02")]
        ],
    )


def test_stores_to_refetch(expect):
    responses = [
        (1, 1, None, 200, '{"number_stores": 9}'),
        (2, 1, None, 200, '{"number_stores": 3}'),
        (3, 1, 0, 200, "{}"),
        *[(4, 1, 1, 200, '{"cut')] * 2,
        (5, 1, 1, None, None),
        (6, 2, None, 503, '{"number_stores": 1}'),
    ]
    columns = ("request_id", "crawl_id", "store_number", "http_status", "response_body")
    expect(
        "stores_to_refetch",
        [(1, 1, 2, None), (1, 2, 0, None), (2, None, 1, 503)],
        store_responses=[dict(zip(columns, response)) for response in responses],
    )


def test_accounts_linked_by_cards(expect):
    links = [
        (3, "01"),
        (2, "01"),
        (2, "02"),
        (1, "02"),
        (4, "03"),
        (4, "99"),
        (1, "99"),
        (9, "03"),
    ]
    expect(
        "accounts_linked_by_cards",
        [
            *((make_uuid(n), make_uuid(1), 3, 2) for n in (1, 2, 3)),
            (make_uuid(4), make_uuid(4), 1, 1),
        ],
        raw_users=[user(n) for n in range(1, 6)],
        raw_cards=[card("01"), card("02"), card("03")],
        raw_orders=[
            order(user_uuid=make_uuid(n), card_number=number) for n, number in links
        ],
    )


def test_resolve_duplicate_users(expect):
    expect(
        "resolve_duplicate_users",
        [
            *((make_uuid(n), make_uuid(1), 3) for n in (1, 2, 3)),
            *((make_uuid(n), make_uuid(n), 1) for n in (4, 5)),
        ],
        raw_users=[
            user(1, phone_number="+44 123 x9"),
            user(
                2, phone_number="0123", country_code="DE", email_address=" A@x.example"
            ),
            user(3, email_address="a@x.example"),
            *(user(n, email_address="none", phone_number="none") for n in (4, 5)),
        ],
    )


def test_cross_border_sales(expect):
    sales = [(1, "s1", 2), (1, "s1", 3), (2, "web", None), (9, "s1", 1)]
    expect(
        "cross_border_sales",
        [("GB", "DE", "Offline", 2, 1, 5), (None, "GB", "Web", 1, 1, None)],
        raw_users=[user(1, country_code="GGB"), user(2, country_code="")],
        raw_stores=[store("s1", country_code="DE"), WEB_STORE],
        raw_orders=[
            order(1, code, quantity=q, user_uuid=make_uuid(n)) for n, code, q in sales
        ],
    )


def test_duplicate_flags(expect):
    expect(
        "flag_duplicate_orders",
        [(0, True, 2, 0), (1, True, 2, 0), (2, False, 1, 2)],
        raw_orders=[order(), order(1, "s2", quantity=5), order(card_number="")],
    )
    expected_flags = [(0, True, 2), (1, True, 2), (2, False, 1)]
    weights = ("500g", "0.5kg", "501g")
    products = [product("p1", weight=weight) for weight in weights]
    expect("flag_duplicate_products", expected_flags, raw_products=products)
    store_details = [
        ("1 Way\nA", "2005-01-27"),
        ("1 Way,B", "January 2005 27"),
        ("1 Way", "2005-01-27"),
    ]
    stores = [
        store("s1", address=address, opening_date=day) for address, day in store_details
    ]
    expect("flag_duplicate_stores", expected_flags, raw_stores=stores)


def test_orders_before_start_dates(expect):
    expect(
        "orders_before_start_dates",
        [(0, "opening_date", date(2021, 2, 28), date(2021, 3, 1))],
        raw_users=[user(1, join_date="2021-02-28")],
        raw_stores=[store("s1", opening_date="2021/03/01")],
        raw_products=[product("p1")],
        raw_sale_times=[sale_time(1, "2021-2-28"), sale_time(2, "2020-2-30")],
        raw_orders=[order(n, user_uuid=make_uuid(1)) for n in (1, 2)],
    )


def test_orders_without_sale_time_are_reported_and_repaired(expect):
    keys = [make_uuid(1).upper(), None, "bad", make_uuid(2)]
    tables = {
        "raw_sale_times": [sale_time(1), sale_time(1), {"date_uuid": "bad"}, {}],
        "raw_orders": [
            order(date_uuid=key, quantity=32_766 + n) for n, key in enumerate(keys)
        ],
    }
    reasons = [(1, "missing"), (2, "malformed"), (3, "unknown")]
    expect("orders_without_sale_time", reasons, "level_0", "reason", **tables)
    repaired = [(make_uuid(1), 32_766), (None, 32_767), (None, None), (None, None)]
    expect("star_orders", repaired, "date_uuid", "product_quantity", **tables)


def test_products_bought_together(expect):
    baskets = {1: "aab", 2: "abc", 3: "abcx", 4: "a", 5: "c", 6: "x", None: "ac"}
    expect(
        "products_bought_together",
        [("a", "b", 3, 1.25)],
        raw_products=[product(code) for code in "abc"],
        raw_orders=[
            order(n, "s1", code) for n, codes in baskets.items() for code in codes
        ],
    )


def test_profile_raw_columns(spark, tmp_path):
    card_numbers = [
        None,
        "",
        " ",
        "N/A",
        "n/a",
        "123456789",
        "1234567890",
        "1234567890",
    ]
    data_dir = write_inputs(tmp_path, raw_cards=list(map(card, card_numbers)))
    profile = row_multiset(JOBS["profile_raw_columns"](spark, data_dir))
    assert ("raw_cards", "card_number", 8, 1, 2, 1, 2, 6) in profile
    assert ("raw_users", "address", 0, 0, 0, 0, 0, 0) in profile


def test_reconcile_report_totals(expect):
    expect(
        "reconcile_report_totals",
        [(True, True, True, 2, 2, 2.0), (False, False, False, 1, 4, None)],
        raw_stores=[store("s1")],
        raw_products=[product("p1")],
        raw_sale_times=[sale_time(1)],
        raw_orders=[
            order(quantity=2),
            order(quantity=None),
            order(None, "S1", None, 4),
        ],
    )


def test_sales_by_time_period(expect):
    expect(
        "sales_by_time_period",
        [("Web", "Evening", 3, 2, 3, 75.0), ("Web", None, 1, 1, 1, 25.0)],
        raw_stores=[WEB_STORE],
        raw_sale_times=[
            sale_time(n, time_period="NULL" if n == 3 else "Evening") for n in range(4)
        ],
        raw_orders=[order(n, "web") for n in (1, 1, 2, 3, 9)],
    )


def test_sales_by_weight_class(expect):
    weights = {"a": "1500g", "b": "4 x 500g", "c": "40kg", "d": "140", "e": "3lb"}
    kg_by_class = {
        "Light": 3.0,
        "Mid_sized": 4.0,
        "Heavy": 80.0,
        "Truck_Required": 280.0,
        None: None,
    }
    expect(
        "sales_by_weight_class",
        [(name, "Offline", 1, 2, kilograms) for name, kilograms in kg_by_class.items()],
        raw_stores=[store("s1")],
        raw_products=[product(code, weight=weight) for code, weight in weights.items()],
        raw_orders=[order(1, "s1", code, 2) for code in weights],
    )


def test_time_between_sales_per_store(expect):
    times = ["9:0:0", "09:00:00", "09:00:10", "09:00:15", "24:00:00"]
    expect(
        "time_between_sales_per_store",
        [("s1", 2021, 4, 2, 7.5, 10), ("s1", 2022, 1, 0, None, None)],
        raw_stores=[store("s1")],
        raw_sale_times=[
            *(sale_time(n, time=time) for n, time in enumerate(times)),
            *[sale_time(5, "2021-1-6"), sale_time(6, "2022-1-5")],
        ],
        raw_orders=list(map(order, range(7))),
    )


def test_unsold_products(expect):
    expect(
        "unsold_products",
        [("b", "Thing", 2, 2024), ("c", "Thing", 0, None)],
        raw_products=[
            *[product("a"), product("b")],
            *[product("c", removed="removed"), product("d", removed="Removed")],
        ],
        raw_sale_times=[sale_time(1, "2023-1-1"), sale_time(2, "2024-1-1")],
        raw_orders=[
            order(1, "s1", "a", 0),
            order(2, "s1", "b"),
            order(None, "s1", "b"),
        ],
    )


def test_load_users_keeps_duplicates_and_star_users_deduplicates(expect):
    users = [
        user(1, phone_number="+44 20 7", country_code="GGB"),
        user(1, phone_number="001-234-567-8901x2", country_code="US"),
        user(1, first_name="NULL"),
        user(2, first_name="", user_uuid="z" * 36),
    ]
    columns = ("user_uuid", "country_code", "phone_number")
    latest = (make_uuid(1), "US", "2345678901")
    loaded = [(make_uuid(1), "GB", "0207"), latest, ("z" * 36, "GB", None)]
    expect("load_users", loaded, *columns, raw_users=users)
    expect("star_users", [latest], *columns, raw_users=users)


def test_typed_products_and_sale_times(expect):
    expect(
        "star_products",
        [("p1", 1.25, True)],
        *("product_code", "product_price", "still_available"),
        raw_products=[
            product("p1", "£1.245"),
            product("p1", product_name="LB3D71C025"),
        ],
    )
    expect(
        "star_sale_times",
        [(make_uuid(1), None, None, 13, 2, "")],
        raw_sale_times=[
            sale_time(1),
            sale_time(1, "0-13-2.5", "24:00:00", time_period=""),
        ],
    )


def test_loads_card_pages_product_csv_and_sale_time_json(expect):
    page_text = "card_provider|card_number\nAcme| ?007\nNULL|1\nfooter\nAcme|none"
    expect(
        "load_cards_from_pages",
        [(1, 1, 2, "007", None, "Acme", None), (1, 1, 5, None, None, "Acme", None)],
        card_pages=[{"doc_id": 1, "page_no": 1, "page_text": page_text}] * 2,
    )
    products_csv = f"uuid,product_code,weight\nshort\n{make_uuid(1)},p1,2 x 50g\n{make_uuid(1)},NA,1kg"
    expect(
        "load_products_from_csv",
        [(2, "p1", 0.1)],
        *("record_no", "product_code", "weight"),
        product_files=[delivered(1, products_csv)],
    )
    sale_times_json = f'[{{"date_uuid": "{make_uuid(1)}", "timestamp": "7:5:0", "month": 1e1, "day": 3.5}}]'
    expect(
        "load_sale_times_from_json",
        [(1, "0", make_uuid(1), "07:05:00", None, None, 4, None)],
        sale_time_files=[
            delivered(1, sale_times_json),
            delivered(2, f'{sale_times_json},"x":1'),
        ],
    )
