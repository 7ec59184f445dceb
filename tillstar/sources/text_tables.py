"""Parsers for delimited text in which each CSV file or document page has its own header.

Spark's CSV reader applies one column order to all files and cannot number records. Columns and
their order vary between deliveries, so these readers resolve columns by header name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import Rule, with_column_computed_once
from tillstar.sources.inputs import read_lines
from tillstar.sources.storage import materialize

# Field values that represent null in a CSV export.
CSV_NULL_MARKERS = ("", "NULL", "N/A", "NA", "NaN")

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_CSV_RECORD = (
    rf"\G(?:\A\uFEFF)?+(?!\z)({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r\n|[\r\n]|\z)"
)
_CSV_OPEN_QUOTE = rf'\A(?:{_CSV_FIELD},)*+"(?:[^"]++|"")*+\z'


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read CSV files with one record per line, which Spark can split across tasks.

    ``columns`` maps output column names to each file's header names. Each row also includes
    ``file``, the original line as ``raw_text``, and ``complete``, which is false if the field count
    differs from the header's or a quote is unclosed. Use ``parse_csv_records`` for multiline fields.
    """
    lines = read_lines(spark, path)
    headers = lines.groupBy("file").agg(
        F.min_by("raw_text", "position").alias("_first_line")
    )
    layouts = _with_header_layout(
        headers, F.col("_first_line"), _split_csv_fields, _unquote, columns
    )
    # Materialize the small layouts table so Spark knows its size and avoids shuffling the lines.
    records = lookup_join(lines.drop("position"), materialize(layouts), "file").where(
        F.col("raw_text") != F.col("_first_line")
    )
    rows = _extract_cells(records, ["file"], _split_csv_fields, _unquote, columns)
    return rows.withColumn(
        "complete", F.col("complete") & ~F.col("raw_text").rlike(_CSV_OPEN_QUOTE)
    ).replace(list(CSV_NULL_MARKERS), None, subset=list(columns))


def parse_csv_records(
    files: DataFrame, text_column: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse the CSV content in ``text_column`` into one row per data record.

    ``columns`` maps output column names to header names. Each row keeps the file's other columns
    and adds ``record_no`` (1-based), the original record as ``raw_text``, and ``complete``, which
    is false if the field count differs from the header's.
    """
    records = F.regexp_extract_all(text_column, F.lit(_CSV_RECORD))
    rows = _parse_rows_by_header(
        files, text_column, records, _split_csv_fields, _unquote, columns
    )
    return rows.withColumnRenamed("_number", "record_no").replace(
        list(CSV_NULL_MARKERS), None, subset=list(columns)
    )


def parse_page_tables(
    pages: DataFrame, text_column: str, columns: Sequence[str]
) -> DataFrame:
    """Parse each page's pipe-delimited table into one row per line after the header.

    Each row keeps the page's other columns and adds ``line_no`` (the header is line 1),
    ``raw_text`` and ``complete``, which is false for footers, empty lines and merged cells.
    """
    rows = _parse_rows_by_header(
        pages,
        text_column,
        F.split(text_column, "\n"),
        lambda line: F.split(line, r"\|"),
        F.trim,
        {column: column for column in columns},
    )
    return rows.withColumn("_number", F.col("_number") + 1).withColumnRenamed(
        "_number", "line_no"
    )


def _split_csv_fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD})")
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_rows_by_header(
    documents: DataFrame,
    text_column: str,
    lines: Column,
    split_cells: Rule,
    parse_cell: Rule,
    columns: Mapping[str, str],
) -> DataFrame:
    metadata_columns = [column for column in documents.columns if column != text_column]
    with_lines = with_column_computed_once(documents, "_lines", lines)
    with_layout = _with_header_layout(
        with_lines, F.get("_lines", 0), split_cells, parse_cell, columns
    )
    # Repartition the lines before parsing so that one large document does not cause task skew.
    numbered_lines = (
        with_layout.select(
            *metadata_columns,
            "_width",
            "_positions",
            F.posexplode("_lines").alias("_number", "raw_text"),
        )
        .where(F.col("_number") > 0)
        .repartition(*metadata_columns, "_number")
    )
    return _extract_cells(
        numbered_lines, [*metadata_columns, "_number"], split_cells, parse_cell, columns
    )


def _with_header_layout(
    rows: DataFrame,
    header: Column,
    split_cells: Rule,
    parse_cell: Rule,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add the header's field count (``_width``) and the indexes of ``columns`` (``_positions``)."""
    header_names = F.transform(split_cells(header), lambda cell: parse_cell(cell))
    positions = [
        F.array_position("_header", name).cast("int") - 1 for name in columns.values()
    ]
    layout = {"_width": F.size("_header"), "_positions": F.array(*positions)}
    return (
        with_column_computed_once(rows, "_header", header_names)
        .withColumns(layout)
        .drop("_header")
    )


def _extract_cells(
    lines: DataFrame,
    metadata_columns: Sequence[str],
    split_cells: Rule,
    parse_cell: Rule,
    columns: Mapping[str, str],
) -> DataFrame:
    return with_column_computed_once(
        lines, "_cells", split_cells(F.col("raw_text"))
    ).select(
        *metadata_columns,
        *(
            parse_cell(F.get("_cells", F.get("_positions", index))).alias(name)
            for index, name in enumerate(columns)
        ),
        "raw_text",
        (F.size("_cells") == F.col("_width")).alias("complete"),
    )
