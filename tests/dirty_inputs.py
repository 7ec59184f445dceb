"""Generate small input tables with a high rate of null, malformed and edge-case values.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import timedelta

from tests.support import parse_timestamp, make_uuid
from tillstar.plans.dimensions import DELISTED_PRODUCT_NAMES
from tillstar.schemas import CARD_COLUMNS, PRODUCT_FILE_COLUMNS, SALE_TIME_FILE_COLUMNS

GENERIC_DIRTY_VALUES = (
    None,
    None,
    "",
    " ",
    " ",
    "NULL",
    "null",
    "N/A",
    "x <NA>",
    "Q7KD02MXA4",
    "é𝄞" * 30,
)
DATES = (
    "2019-03-04",
    "2022/11/30",
    "2021 January 7",
    "May 2023 09",
    "1500-02-28",
    "2024-02-29",
)
EDGE_CASE_DATES = (
    "2021-02-30",
    "2021-1-5",
    "27.01.2005",
    " 2019-03-04",
    "2019 may 4",
    "0000-01-01",
)
NUMBERS = ("7", "07", "-2.5", ".5", "3.", " 12.345 ", "+0.005")
EDGE_CASE_NUMBERS = (
    "NaN",
    "1e3",
    "1,299.00",
    "123456789F",
    "1.2.3",
    "7\n",
    "0.1234567890",
)
WEIGHTS = (
    "1.6kg",
    "500g",
    "0.5kg",
    "2000ml",
    "16oz",
    "12 x 100g",
    "4x10kg",
    "90g .",
    "140",
    "0g",
)

# The feed spans the DST transition where the test time zone skips from 02:00 to 02:30.
FEED_START = parse_timestamp("2023-09-30 23:00")


class _DirtyDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases=()):
        draw = self.random.random()
        if draw < 0.8:
            return self.random.choice(typical_values)
        return self.random.choice(
            edge_cases if edge_cases and draw < 0.92 else GENERIC_DIRTY_VALUES
        )

    def uuid(self, cardinality: int):
        value = make_uuid(self.random.randrange(cardinality))
        edge_cases = (
            value[:-1],
            value[:-1] + "Z",
            value.replace("-", ""),
            value + "\n",
        )
        return self.pick((value, value, value.upper()), edge_cases)

    def code(self, prefix: str, cardinality: int):
        value = f"{prefix}{self.random.randrange(cardinality)}"
        return self.pick((value,), (value.upper(), value + " ", value * 30))

    def card_number(self):
        value = f"00{self.random.randrange(300)}"
        return self.pick(
            (value,), (f"??{value}", value[2:], f"00 {value[2:]}", value * 12)
        )

    def moment(self):
        """Draw a timestamp from a coarse grid, so ties and exact 30-minute or 1-day gaps are common."""
        day, half_hour, half_second = (
            self.random.randrange(count) for count in (3, 9, 3)
        )
        return FEED_START + timedelta(
            days=day, minutes=30 * half_hour, seconds=half_second / 2
        )

    def user(self) -> dict:
        contact_id = self.random.randrange(90)
        return {
            "user_uuid": self.uuid(60),
            "first_name": self.pick(("Ann", "NULL", None)),
            "last_name": self.pick(("Öz", "Lee", "Roe", "NULL")),
            "date_of_birth": self.pick(DATES, EDGE_CASE_DATES),
            "email_address": self.pick(
                (f"a{contact_id}@x.example",), (f" A{contact_id}@X.example ",)
            ),
            "address": self.pick(("1 Way\nTown",)),
            "country_code": self.pick(
                ("GB", "US", "DE"), ("GGB", "gb", "Great Britain")
            ),
            "phone_number": self.pick(
                (
                    f"+44(0)20 {contact_id}",
                    f"20{contact_id}",
                    f"001-202-555-01{contact_id:02}x77",
                ),
                ("none", "+49", f"x12 {contact_id}"),
            ),
            "join_date": self.pick(DATES, EDGE_CASE_DATES),
        }

    def card(self) -> dict:
        return {
            "card_number": self.card_number(),
            "expiry_date": self.pick(
                ("01/21", "12/22", "06/30"), ("13/21", "1/21", "00/21")
            ),
            "card_provider": self.pick(("Acme", "Grün Karte")),
            "date_payment_confirmed": self.pick(DATES, EDGE_CASE_DATES),
        }

    def store(self) -> dict:
        return {
            "address": self.pick(
                ("1 Way\nZX 1\nTown", "2 Way, Town"), ("Solo", "\n", "a" * 300)
            ),
            "longitude": self.pick(NUMBERS, EDGE_CASE_NUMBERS),
            "lat": self.pick((None,)),
            "locality": self.pick(("Town",), ("town", "Town ", "BIRMINGHAM")),
            "store_code": self.code("s", 18),
            "staff_numbers": self.pick(
                ("8", "8", "k78", "3R0"), ("0", "many", "32768", "9 " * 25)
            ),
            "opening_date": self.pick(DATES, EDGE_CASE_DATES),
            "store_type": self.pick(("Web Portal", "Local", "Local"), ("web portal",)),
            "latitude": self.pick(NUMBERS, EDGE_CASE_NUMBERS),
            "country_code": self.pick(("DE", "GB"), ("de",)),
            "continent": self.pick(("Europe", "eeEurope"), ("eeee", "ee")),
        }

    def product(self) -> dict:
        return {
            "product_name": self.pick(
                ("Red Mug", 'Tray, 12"', "Two\r\nLines", "back\\slash"),
                DELISTED_PRODUCT_NAMES,
            ),
            "product_price": self.pick(
                ("£2.50", "£10", "1.005", *NUMBERS), ("£", *EDGE_CASE_NUMBERS)
            ),
            "weight": self.pick(
                WEIGHTS, ("3lb", "2 KG", "1,5kg", "-1kg", "1234567890g", "x 5g")
            ),
            "category": self.pick(("pantry", "toys")),
            "ean": self.pick(("0210258308220",)),
            "date_added": self.pick(DATES, EDGE_CASE_DATES),
            "product_uuid": self.uuid(5),
            "removed": self.pick(("Listed", "Listed", "Removed"), ("removed",)),
            "product_code": self.code("p", 25),
        }

    def sale_time(self, num_sales: int = 120) -> dict:
        edge_case_parts = (
            "0",
            "0.4",
            "2.5",
            "3.5",
            "13",
            "-1",
            "Nov",
            "2147483647",
            "9" * 11,
            "1e1",
        )
        return {
            "sale_time": self.pick(
                ("09:00:00", "9:5:3", "10:00:01", "23:59:59", "0:0:0"),
                ("24:00:00", "12:30", "1:60:0"),
            ),
            "sale_month": self.pick(("1", "02", "2.0"), edge_case_parts),
            "sale_year": self.pick(("2021", "2022", "2023.0"), edge_case_parts),
            "sale_day": self.pick(("5", "30"), edge_case_parts),
            "time_period": self.pick(("Night", "Forenoon")),
            "date_uuid": self.uuid(num_sales),
        }

    def order(self) -> dict:
        quantities = (1, 1, 2, 3, 7, 0, -2, None, 32767, 32768, -32769, 5_000_000_017)
        return {
            "date_uuid": self.uuid(140),
            "user_uuid": self.uuid(65),
            "card_number": self.card_number(),
            "store_code": self.code("s", 16),
            "product_code": self.code("p", 22),
            "product_quantity": self.random.choice(quantities),
        }

    def change(self, change_id: int) -> dict:
        change_type = self.random.choice(
            ("insert", "insert", "insert", "update", "delete")
        )
        return {
            "change_id": change_id,
            "level_0": self.random.randrange(750, 900)
            + self.random.choice((0, 0, 0, -(2**40))),
            "change_type": change_type,
            "changed_at": self.moment(),
            "received_at": self.moment(),
            **(
                {}
                if change_type == "delete"
                else {**self.order(), "user_uuid": self.uuid(8)}
            ),
        }

    def some_of(self, items) -> list:
        return self.random.sample(
            list(items), len(items) - (self.random.random() < 0.3)
        )

    def page(self) -> str | None:
        columns = self.some_of((*CARD_COLUMNS, "note"))
        lines = [" | ".join(columns)]
        for _ in range(8):
            cells = [self.card().get(name) or "" for name in columns]
            lines.append(
                self.random.choice((" | ", "|", "  |  ", " | ", " ")).join(cells)
            )
        return self.pick(("\n".join([*lines, "", "Page 1 of 2", ""]),))

    def response(self, request_id: int) -> dict:
        store_number = self.random.choice((None, None, *range(-1, 9)))
        store = self.store()
        fields = {name: store[name] for name in self.some_of(store)}
        count_payload = {"number_stores": self.random.randrange(9)}
        body = json.dumps(
            count_payload if store_number is None else {"index": 1, **fields}
        )
        return {
            "request_id": request_id,
            "crawl_id": self.random.randrange(14),
            "store_number": store_number,
            "fetched_at": self.moment(),
            "http_status": self.random.choice((200, 200, 200, 200, 503, None)),
            "response_body": self.pick(
                (body,), (body[:-1], body + "x", f"[{body}]", "{}")
            ),
        }

    def product_file(self) -> str | None:
        columns = self.some_of(PRODUCT_FILE_COLUMNS)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.random.choice(("\n", "\r\n")),
            quoting=self.random.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
        )
        writer.writerow(["", *(PRODUCT_FILE_COLUMNS[name] for name in columns)])
        for row_index in range(self.random.randrange(6)):
            product = {**self.product(), "product_code": self.code("p", 35)}
            extra_fields = ["surplus"] * (self.random.random() < 0.1)
            writer.writerow(
                [row_index, *(product[name] for name in columns), *extra_fields]
            )
        return self.pick((buffer.getvalue(),))

    def sale_time_file(self) -> str | None:
        fields = dict(self.some_of(SALE_TIME_FILE_COLUMNS.items()))
        sales = [
            {**self.sale_time(140), "sale_day": self.pick((5, "6"))} for _ in range(12)
        ]
        records = [
            {fields[name]: sale[name] for name in self.some_of(fields)}
            for sale in sales
        ]
        columns = {
            field: {
                str(n): record[field]
                for n, record in enumerate(records)
                if field in record
            }
            for field in fields.values()
        }
        payload = self.random.choice((records, columns))
        text = json.dumps(payload, indent=self.random.choice((None, 1)))
        return self.pick(
            (text, "\n " + text), (text[:-1], text[: len(text) // 2], "[]", "{}")
        )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, satisfying only the constraints the real sources guarantee."""
    gen = _DirtyDataGenerator(seed)

    def add_duplicates(records: list[dict]) -> list[dict]:
        return records + gen.random.sample(records, len(records) // 8)

    def generate_files(make_text) -> list[dict]:
        return [
            {"file_id": n, "delivered_at": gen.moment(), "file_text": make_text()}
            for n in range(20)
        ]

    orders = add_duplicates([gen.order() for _ in range(720)])
    pages = [
        {"doc_id": n // 3, "page_no": n % 3 + 1, "page_text": gen.page()}
        for n in range(24)
    ]
    return {
        "raw_orders": orders,
        "raw_users": [gen.user() for _ in range(120)],
        "raw_cards": [gen.card() for _ in range(80)],
        "raw_stores": [gen.store() for _ in range(60)],
        "raw_products": add_duplicates([gen.product() for _ in range(80)]),
        "raw_sale_times": [gen.sale_time() for _ in range(240)],
        "order_feed": add_duplicates([gen.change(n) for n in range(300)]),
        "card_pages": add_duplicates(pages),
        "store_responses": add_duplicates([gen.response(n) for n in range(240)]),
        "product_files": generate_files(gen.product_file),
        "sale_time_files": generate_files(gen.sale_time_file),
    }
