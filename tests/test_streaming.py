"""Streams lose and repeat nothing when they are stopped, resumed and given more files."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.dirty_inputs import generate_dirty_tables
from tests.support import (
    assert_same_table,
    parse_timestamp,
    change,
    delivered,
    make_input_df,
    make_input_table,
    rows,
    run_sql,
    inject_failure_before_commit,
    make_uuid,
    write_inputs,
)
from tillstar.operators.gaps import gaps_within_day
from tillstar.operators.rows import union_by_name
from tillstar.schemas import EXTRACT_SCHEMAS
from tillstar.streaming import activity, intake, pairing, sql, totals
from tillstar.streaming.runner import Pace

STREAMS = {
    intake.stream_load_orders: intake.LOADED_TABLE,
    intake.stream_orphan_keys: intake.ALERTS_TABLE,
    totals.stream_online_vs_offline: f"{totals.FEED_ORDERS}_recent",
    totals.stream_hourly_sales: totals.HOURLY_TABLE,
    pairing.stream_orders_with_sale_times: pairing.JOINED_TABLE,
    activity.stream_time_between_sales: activity.PACE_TABLE,
    activity.stream_shopping_visits: activity.VISITS_TABLE,
}


def write_landing_file(folder, source: str, name: str, records: list[dict]) -> None:
    """Put a file into a landing folder so that it appears complete."""
    landing = folder / f"{source}.parquet"
    landing.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_input_table(source, records), landing / "_incoming")
    (landing / "_incoming").rename(landing / f"{name}.parquet")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stop_resume_and_redelivery(spark, warehouse, tmp_path, monkeypatch, job):
    tables = generate_dirty_tables(seed=4)
    data = tmp_path / "in"

    def deliver(name: str, part: slice) -> None:
        for source in ("order_feed", "sale_time_files"):
            write_landing_file(data, source, name, tables[source][part])

    deliver("first", slice(0, None, 2))
    deliver("second", slice(1, None, 2))
    for name in EXTRACT_SCHEMAS:
        pq.write_table(make_input_table(name, tables[name]), data / f"{name}.parquet")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure_before_commit(patch, STREAMS[job], after=1)
        job(spark, str(data), warehouse.root.uri)
    deliver("again", slice(0, None, 3))
    result = job(spark, str(data), warehouse.root.uri)

    expected = getattr(sql, f"{job.__name__.upper()}_SQL")
    assert_same_table(
        result.toArrow(), run_sql(write_inputs(tmp_path / "all", **tables), expected)
    )


def test_a_recorded_log_is_read_in_batches_and_only_once(spark, warehouse, tmp_path):
    feed = [change(n, n, "insert", "2024-01-01") for n in range(9)]
    data = write_inputs(tmp_path / "in", order_feed=feed)
    for _ in range(2):
        assert intake.stream_load_orders(spark, data, warehouse.root.uri).count() == 9
        assert warehouse.version() == 3


def test_a_file_with_an_old_date_is_not_ignored(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path, "order_feed", "recent", [change(1, 1, "insert", "2024-01-01")]
    )
    intake.stream_load_orders(spark, tmp_path, warehouse.root.uri)
    write_landing_file(
        tmp_path, "order_feed", "restored", [change(2, 2, "insert", "2024-01-01")]
    )
    a_year_ago = time.time() - 365 * 86_400
    os.utime(tmp_path / "order_feed.parquet/restored.parquet", (a_year_ago, a_year_ago))
    assert intake.stream_load_orders(spark, tmp_path, warehouse.root.uri).count() == 2


def test_a_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    def wait_for_commits(count: int) -> None:
        deadline = time.monotonic() + 120
        while warehouse.version() < count:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    write_landing_file(
        tmp_path, "order_feed", "a", [change(1, 1, "insert", "2024-01-01")]
    )
    pace = Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            intake.stream_load_orders, spark, tmp_path, warehouse.root.uri, pace
        )
        try:
            wait_for_commits(1)
            write_landing_file(
                tmp_path, "order_feed", "b", [change(2, 2, "insert", "2019-01-01")]
            )
            wait_for_commits(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(rows(running.result(), "change_id")) == [(1,), (2,)]


def test_a_late_order_joins_two_visits_and_leaves_older_days_alone(spark, warehouse):
    def place(first_id: int, *times: str) -> None:
        batch = [
            change(n, n, "insert", t, user_uuid=make_uuid(1))
            for n, t in enumerate(times, first_id)
        ]
        changes = make_input_df(spark, "order_feed", batch)
        activity.update_visits(warehouse, activity.VISIT_QUIET, changes)

    place(0, "2023-12-20 10:00", "2024-01-01 23:40", "2024-01-02 00:40")
    old_day = warehouse.read(activity.VISITS_TABLE, ["day=2023-12-20"]).inputFiles()
    place(3, "2024-01-02 00:10")

    visits = warehouse.read(activity.VISITS_TABLE)
    assert sorted(rows(visits, "first_at", "last_at", "order_rows"))[1:] == [
        (parse_timestamp("2024-01-01 23:40"), parse_timestamp("2024-01-02 00:40"), 3)
    ]
    assert set(old_day) < set(visits.inputFiles())


def capture_appended_entries(warehouse, table: str, step) -> DataFrame:
    """The entries that ``step`` adds to a revised table, none of whose files it may rewrite."""
    before = set(warehouse.read(f"{table}_entries").inputFiles())
    step()
    after = set(warehouse.read(f"{table}_entries").inputFiles())
    assert before < after
    return warehouse.spark.read.parquet(*(after - before))


def test_a_late_order_revises_only_its_own_customer(spark, warehouse):
    def place(numbers: range, time: str) -> None:
        batch = [
            change(n, n, "insert", time, user_uuid=make_uuid(n % 10)) for n in numbers
        ]
        activity.update_visits(
            warehouse, activity.VISIT_QUIET, make_input_df(spark, "order_feed", batch)
        )

    place(range(10), "2024-01-01 10:00")
    late = partial(place, range(13, 14), "2024-01-01 09:30")
    entries = capture_appended_entries(warehouse, activity.VISITS_TABLE, late)
    assert sorted(rows(entries, "user_uuid", "order_rows", "sign")) == [
        (make_uuid(3), 1, -1),
        (make_uuid(3), 2, 1),
    ]


def test_a_late_file_revises_only_its_own_sale(spark, warehouse):
    def arrive(feed: list[dict], files: list[dict]) -> None:
        parts = make_input_df(spark, "order_feed", feed), make_input_df(
            spark, "sale_time_files", files
        )
        pairing.pair_batch(warehouse, union_by_name(parts))

    arrive(
        [
            change(n, n, "insert", "2024-01-01", date_uuid=make_uuid(n))
            for n in range(10)
        ],
        [],
    )
    late = partial(
        arrive,
        [],
        [delivered(7, json.dumps([{"date_uuid": make_uuid(3)}]), "2024-01-02")],
    )
    entries = capture_appended_entries(warehouse, pairing.JOINED_TABLE, late)
    assert set(rows(entries, "change_id", "file_id", "sign")) == {
        (3, None, -1),
        (3, 7, 1),
    }


def test_a_late_order_sorts_only_its_own_hour_of_its_own_store(
    spark, warehouse, monkeypatch
):
    def sell(*sales: tuple[str, str]) -> None:
        batch = [
            change(0, 0, "insert", f"2024-01-01 {t}", store_code=code)
            for code, t in sales
        ]
        activity.update_store_pace(warehouse, make_input_df(spark, "order_feed", batch))

    def watched(moments: DataFrame, *keys) -> DataFrame:
        assert sorted(rows(moments, "store_code", "second")) == [("a", 0), ("a", 600)]
        return gaps_within_day(moments, *keys)

    sell(("a", "00:00"), ("a", "02:00"), ("b", "00:30"))
    monkeypatch.setattr(activity, "gaps_within_day", watched)
    sell(("a", "00:10"))
    figures = warehouse.read(activity.PACE_TABLE).drop("day")
    assert sorted(rows(figures)) == [("a", 3, 3600.0, 6600), ("b", 1, None, None)]
