"""Golden dataset: seven synthetic orders in a valid star schema, small enough to verify by hand."""

from __future__ import annotations

from tests.support import card, order, product, sale_time, store, make_uuid, user


def build_golden_tables() -> dict[str, list[dict]]:
    sales = [
        (1, "s1", "p1", 4),
        (2, "s2", "p2", 1),
        (3, "s3", "p2", 3),
        (4, "s4", "p3", 7),
        (5, "s2", "p2", 5),
        (6, "s1", "p1", 2),
        (99, "s3", "p1", 2),
    ]
    berlin = {"country_code": "DE", "locality": "Berlin"}
    return {
        "raw_orders": [
            order(*sale, user_uuid=make_uuid(1), card_number="01") for sale in sales
        ],
        "raw_users": [user(1)],
        "raw_cards": [card("01")],
        "raw_stores": [
            store("s1", store_type="Web Portal", longitude="N/A", staff_numbers="100"),
            store("s2", **berlin, staff_numbers="10"),
            store("s3", **berlin, store_type="Outlet", staff_numbers="20"),
            store("s4", country_code="US", locality="Austin"),
        ],
        "raw_products": [
            product("p1", "£2.50"),
            product("p2", "£10.00"),
            product("p3", None),
        ],
        "raw_sale_times": [
            sale_time(1, "2021-1-5", "09:00:00"),
            sale_time(2, "2021-1-5", "09:00:00"),
            sale_time(3, "2021-1-5", "10:00:01"),
            sale_time(4, "2021-1-5", "12:00:01"),
            sale_time(5, "2021-2-1", "08:00:00"),
            sale_time(6, "2022-3-9", "23:59:59"),
        ],
    }


def extend_golden_tables(**extra_rows: list[dict]) -> dict[str, list[dict]]:
    """Return the golden tables with the given rows appended."""
    tables = build_golden_tables()
    return {
        **tables,
        **{name: tables.get(name, []) + rows for name, rows in extra_rows.items()},
    }
