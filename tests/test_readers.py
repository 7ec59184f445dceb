"""Test the CSV, JSON and page table readers. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    parse_timestamp,
    row_multiset,
    change,
    sorted_column_values,
    frame,
    make_input_df,
    rows,
)
from tillstar.sources.deliveries import (
    find_missing_stores,
    unpack_card_pages,
    unpack_product_files,
    unpack_store_responses,
)
from tillstar.sources.inputs import read_delivered_files, split_into_deliveries
from tillstar.sources.json_tables import parse_json_tables, read_json_lines
from tillstar.sources.text_tables import parse_csv_records, read_csv

COLUMN_MAPPING = {"a": "A", "b": "B"}
FIELD_STRATEGY = st.text(alphabet=list('x,"\n\r \\é'), max_size=5)
CSV_FILE_STRATEGY = st.tuples(
    st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY), max_size=6),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def files(spark, *texts):
    return frame(spark, file=list(range(len(texts))), text=list(texts))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(CSV_FILE_STRATEGY, min_size=15, max_size=25))
def test_csv_round_trips_python_writer_output(spark, file_specs):
    texts, expected = [], []
    for file_index, (records, quoting) in enumerate(file_specs):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([("B", "A"), *records])
        texts.append(buffer.getvalue())
        expected += [
            (file_index, n, a or None, b or None) for n, (b, a) in enumerate(records, 1)
        ]
    records = parse_csv_records(files(spark, *texts), "text", COLUMN_MAPPING).where(
        "complete"
    )
    assert (
        rows(records.orderBy("file", "record_no"), "file", "record_no", "a", "b")
        == expected
    )


def test_csv_numbers_skipped_records_and_fills_missing_columns_with_null(spark):
    texts = (
        '\ufeffA,C\n1,2\n1,2,3\n\nNaN,x\n"",y',
        "A,B\n",
        "",
        None,
        'A,B\n1,"open\n2,3',
    )
    records_df = parse_csv_records(
        files(spark, *texts), "text", COLUMN_MAPPING
    ).orderBy("file", "record_no")
    assert rows(records_df, "file", "record_no", "a", "b", "complete") == [
        (0, 1, "1", None, True),
        (0, 2, "1", None, False),
        (0, 3, None, None, False),
        (0, 4, None, None, True),
        (0, 5, None, None, True),
        (4, 1, "1", "open\n2,3", True),
    ]


def test_csv_handles_large_fields_and_files(spark):
    large_field_csv = 'A,B\n1,"' + 'x"",\n' * 200_000 + '"\n'
    records_df = parse_csv_records(
        files(spark, large_field_csv, "A,B\n" + "1,2\n" * 100_000),
        "text",
        COLUMN_MAPPING,
    )
    assert row_multiset(
        records_df.selectExpr("length(b)").groupBy("length(b)").count()
    ) == {
        (800_000, 1): 1,
        (1, 100_000): 1,
    }


def test_card_pages_are_aligned_by_header_and_skipped_lines_are_quarantined(spark):
    first_page = "card_provider | note | card_number\n Acme | x | 007 \nAcme x | 1\n\nPage 1 of 2\n"
    pages = [
        {"doc_id": 1, "page_no": 1, "page_text": first_page},
        {"doc_id": 1, "page_no": 1, "page_text": first_page},
        {"doc_id": 1, "page_no": 2, "page_text": "card_number|expiry_date\n8|"},
        {"doc_id": 2, "page_no": 1, "page_text": None},
    ]
    cards_df, quarantined_df = unpack_card_pages(
        make_input_df(spark, "card_pages", pages)
    )
    assert rows(cards_df.orderBy("page_no")) == [
        (1, 1, 2, "007", None, "Acme", None),
        (1, 2, 2, "8", "", None, None),
    ]
    assert rows(quarantined_df.orderBy("line_no")) == [
        (1, 1, 3, "Acme x | 1"),
        (1, 1, 5, "Page 1 of 2"),
    ]


def test_column_and_record_oriented_json_produce_same_rows(spark):
    by_column = '{"A": {"0": 1, "1": null}, "B": {"1": "y", "2": "z"}}'
    by_record = ' [{"A": 1, "C": 0}, {"A": null, "B": "y"}, {"B": "z"}]'
    parsed_df, _ = parse_json_tables(
        files(spark, by_column, by_record), "text", COLUMN_MAPPING
    )
    expected = [("0", "1", None), ("1", None, "y"), ("2", None, "z")]
    assert row_multiset(parsed_df, "row_label", "a", "b") == dict.fromkeys(expected, 2)


def test_malformed_json_produces_no_rows_and_is_quarantined_in_full(spark):
    malformed_texts = [
        '{"A": {"0": "1"}, "B": {"0": "',
        '{"A": {"0": "1"}',
        '{"A": {"0": "1"}} and more',
        '{"A": {"0": "1"}}}',
        '{"A": {"0": "1"}},"x":1',
        '{"A": {"0": "1"}},"value":{"A": {"0": "2"}}',
        '{"A": {"0": "1"}},"0":null}}',
        '{"A": {"0": 01.5}}',
        '{"A": {1.5: 2.5}}',
        "{'A': {'0': '1'}}",
        '{"A": {"0": "1"}, "B": 5}',
        '[{"A": "1"}, {"A"',
        '[{"A": "1"}, 2]',
        "null",
        "",
        None,
    ]
    files_df = files(spark, *malformed_texts, "{}", "[]")
    parsed_df, quarantined_df = parse_json_tables(files_df, "text", COLUMN_MAPPING)
    assert parsed_df.isEmpty()
    assert rows(quarantined_df.orderBy("file")) == list(enumerate(malformed_texts))


def test_json_preserves_number_formatting(spark):
    text = r'[{"A": 1e1, "B": "1.50, \" 2e1]"}, {"A": -2.50 , "B": 7}]'
    parsed_df, _ = parse_json_tables(files(spark, text), "text", COLUMN_MAPPING)
    assert rows(parsed_df.orderBy("row_label"), *COLUMN_MAPPING) == [
        ("1e1", '1.50, " 2e1]'),
        ("-2.50", "7"),
    ]


def test_store_response_with_trailing_content_counts_as_missing(spark):
    bodies = {None: '{"number_stores": 1}', 0: '{"store_code":"s"},"store_type":"Mall"'}
    calls = [
        {
            "request_id": n,
            "crawl_id": 1,
            "store_number": store_number,
            "response_body": body,
        }
        for n, (store_number, body) in enumerate(bodies.items())
    ]
    responses_df = make_input_df(
        spark, "store_responses", [{**call, "http_status": 200} for call in calls]
    )
    assert unpack_store_responses(responses_df).rows.isEmpty()
    assert rows(find_missing_stores(responses_df)) == [(1, 0)]


def test_reads_csv_and_json_files_from_disk(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ',EAN,product_name\n0,0012,"Mug, ""£"""\n1,N/A,NA\n', "utf-8"
    )
    (tmp_path / "a.json").write_text(
        "\n".join(map(json.dumps, [{"A": 7}, {"B": "x", "C": 1}]))
    )
    expected = {("0012", 'Mug, "£"', None), (None, None, None)}

    columns = {"ean": "EAN", "product_name": "product_name", "weight": "weight"}
    assert (
        set(rows(read_csv(spark, f"{tmp_path}/a.csv", columns), *columns)) == expected
    )
    unpacked = unpack_product_files(read_delivered_files(spark, f"{tmp_path}/a.csv"))
    assert set(rows(unpacked.rows, *columns)) == expected
    records_df = read_json_lines(spark, f"{tmp_path}/a.json", COLUMN_MAPPING)
    assert rows(records_df, *COLUMN_MAPPING) == [("7", None), (None, "x")]


def test_splitting_log_into_deliveries_by_time_preserves_all_rows(spark):
    times = ["1969-12-31 23:59:59.5", "1970-01-01 00:00:03", "1970-01-01 00:00:08.9"]
    log_df = make_input_df(
        spark, "order_feed", [change(n, n, "insert", t) for n, t in enumerate(times)]
    )
    deliveries = split_into_deliveries(log_df, "received_at", 3)
    assert [sorted_column_values(df, "received_at") for df in deliveries] == [
        [parse_timestamp(time)] for time in times
    ]
