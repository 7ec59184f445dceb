"""Helpers for building small test inputs and comparing results.

All people, card numbers, phone numbers and corrupted values in the tests are synthetic.
"""

from __future__ import annotations

import math
import re
import tempfile
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schemas import INPUT_SCHEMAS
from tillstar.sources.warehouse import Warehouse


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def make_uuid(number: int) -> str:
    """Return a valid UUID that contains letters and sorts by ``number``."""
    return f"{number:08x}-abcd-4ef0-8abc-0123456789ab"


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def user(number: int, **cells) -> dict:
    return {
        "user_uuid": make_uuid(number),
        "first_name": "Ann",
        "country_code": "GB",
        **cells,
    }


def card(number: str | None, **cells) -> dict:
    return {
        "card_number": number,
        "expiry_date": "01/30",
        "card_provider": "Acme",
        **cells,
    }


def store(code: str | None, **cells) -> dict:
    return {"store_code": code, "store_type": "Local", "country_code": "GB", **cells}


def product(code: str | None, price: str | None = "£1.00", **cells) -> dict:
    defaults = {"product_name": "Thing", "product_uuid": make_uuid(0)}
    return {"product_code": code, "product_price": price, **defaults, **cells}


def sale_time(
    number: int, day: str = "2021-1-5", time: str | None = "09:00:00", **cells
) -> dict:
    date_parts = dict(zip(("sale_year", "sale_month", "sale_day"), day.split("-")))
    return {"date_uuid": make_uuid(number), "sale_time": time, **date_parts, **cells}


def order(
    sale: int | None = 1, store_code="s1", product_code="p1", quantity=1, **cells
) -> dict:
    return {
        "date_uuid": None if sale is None else make_uuid(sale),
        "store_code": store_code,
        "product_code": product_code,
        "product_quantity": quantity,
        **cells,
    }


def change(change_id: int, level_0: int, operation: str, time: str, **cells) -> dict:
    metadata = {"change_id": change_id, "level_0": level_0, "change_type": operation}
    timestamps = {
        "changed_at": parse_timestamp(time),
        "received_at": parse_timestamp(time),
    }
    values = {} if operation == "delete" else order()
    return {**metadata, **timestamps, **values, **cells}


def delivered(file_id: int, text: str | None, time: str = "2024-01-01") -> dict:
    return {
        "file_id": file_id,
        "delivered_at": parse_timestamp(time),
        "file_text": text,
    }


def make_input_table(name: str, records: list[dict]) -> pa.Table:
    """Build an input table from records, adding row numbers and leaving missing fields null."""
    indexed_records = [
        {"row_index": n, "level_0": n, **record} for n, record in enumerate(records)
    ]
    return pa.Table.from_pylist(indexed_records, to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, records), INPUT_SCHEMAS[name])


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def frame(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples for order-independent comparison."""
    return Counter(rows(df, *columns))


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, with nulls first."""
    return [value for (value,) in rows(df.select(column).orderBy(column))]


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "4GB", "threads": 2}) as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str | Path, query: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sorted_rows = (
        sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(*sorted_rows):
        assert all(map(_values_match, left, right)), f"{left} != {right}"


def inject_failure_before_commit(monkeypatch, table: str, after: int = 0) -> None:
    """Allow ``after`` commits to ``table``, then raise ``Stopped`` just before any further one."""
    original_commit = Warehouse.commit
    commit_attempts = []

    def failing_commit(self, *staged, **options):
        if any(change.table == table for change in staged):
            commit_attempts.append(table)
            if len(commit_attempts) > after:
                raise Stopped(table)
        original_commit(self, *staged, **options)

    monkeypatch.setattr(Warehouse, "commit", failing_commit)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows its tasks read, according to Spark's event log."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = Path(log_dir, "events").read_text("utf-8")
    return sum(map(int, re.findall(r'"Records Read":(\d+)', events)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(values.to_pylist() for values in table.columns)))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
