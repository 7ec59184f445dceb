"""Strict JSON parsing and readers for tabular JSON data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillstar.operators.rows import with_column_computed_once
from tillstar.sources.inputs import read_lines
from tillstar.sources.storage import Materializer, as_planned

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_OR_FLOAT_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|(?<![0-9])(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*+[,\]}])"
)
_FLOAT_PRECHECK_PATTERN = r"[0-9][.eE][-+0-9]++\s*+[,\]}]"
_COLUMN_ORIENTED_SCHEMA = MapType(StringType(), MapType(StringType(), StringType()))


def build_string_schema(fields: Iterable[str]) -> StructType:
    """Build a flat schema that reads every field, including numeric ones, as a string."""
    return StructType([StructField(field, StringType()) for field in fields])


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse ``text`` into column ``name``; null unless it is one JSON value matching ``schema``.

    ``from_json`` ignores trailing content and returns partial results for malformed input. To
    detect both, the text is wrapped in an envelope that must parse to exactly two entries. The
    second is a sentinel keyed by the text's hash, so the input cannot spoof it. Numbers keep their
    original formatting.
    """
    sentinel = F.xxhash64(text).cast("string")
    # Quote floats so that 1e1 is not normalized to "10.0". Existing strings are unaffected.
    quoted = F.regexp_replace(text, _STRING_OR_FLOAT_PATTERN, '"$1$2"')
    value = F.when(text.rlike(_FLOAT_PRECHECK_PATTERN), quoted).otherwise(text)
    wrapped = F.concat(
        F.lit('{"entries":{"value":'), value, F.lit(',"'), sentinel, F.lit('":null}}')
    )
    envelope_schema = (
        StructType()
        .add("entries", MapType(StringType(), schema))
        .add("corrupt", "string")
    )
    parsed = F.struct(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS).alias("json"),
        sentinel.alias("mark"),
    )

    entries = F.col(f"{name}.json.entries")
    has_expected_keys = F.map_keys(entries) == F.array(
        F.lit("value"), F.col(f"{name}.mark")
    )
    return with_column_computed_once(df, name, parsed).withColumn(
        name,
        F.when(has_expected_keys & F.isnull(f"{name}.json.corrupt"), entries["value"]),
    )


def read_json_lines(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read JSON Lines files, which Spark can split across tasks.

    ``columns`` maps output column names to JSON fields. Each row also includes ``file``, the
    original line as ``raw_text``, and ``complete``, which is false if the line is not a JSON object.
    """
    lines = with_parsed_json(
        read_lines(spark, path), "_record", F.col("raw_text"), _record(columns)
    )
    record = F.col("_record")
    field_columns = (record[field].alias(name) for name, field in columns.items())
    return lines.select(
        "file", *field_columns, "raw_text", record.isNotNull().alias("complete")
    )


def parse_json_tables(
    files: DataFrame,
    text_column: str,
    columns: Mapping[str, str],
    materializer: Materializer = as_planned,
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows, one per document and ``row_label``, and the malformed files in full.

    ``columns`` maps output column names to JSON fields. A document is either column-oriented
    (``{field: {row label: value}}``) or an array of records labelled by zero-based position.
    """
    document = F.col(text_column)
    is_array = F.col("_is_array")
    parsed = files.withColumn("_is_array", document.rlike(r"\A\s*+\["))
    parsed = with_parsed_json(
        parsed, "_records", F.when(is_array, document), ArrayType(_record(columns))
    )
    parsed = with_parsed_json(
        parsed, "_fields", F.when(~is_array, document), _COLUMN_ORIENTED_SCHEMA
    )
    is_malformed = F.isnull("_records") & F.isnull("_fields")
    parsed = materializer(
        parsed.withColumn(text_column, F.when(is_malformed, document))
    )
    metadata_columns = [column for column in files.columns if column != text_column]
    return _explode_rows(parsed, metadata_columns, columns), parsed.where(
        is_malformed
    ).select(*files.columns)


def _explode_rows(
    parsed: DataFrame, metadata_columns: list[str], columns: Mapping[str, str]
) -> DataFrame:
    array_rows = (
        parsed.where("_is_array")
        .select(
            *metadata_columns, F.posexplode("_records").alias("_position", "_record")
        )
        .repartition(*metadata_columns, "_position")
        .select(
            *metadata_columns,
            F.col("_position").cast("string").alias("row_label"),
            *(F.col("_record")[field].alias(name) for name, field in columns.items()),
        )
    )
    # Spark map lookups are linear scans, so explode the cells and group by row label instead.
    pivot_exprs = {
        name: F.last(F.when(F.col("_field") == field, F.col("_cell")), ignorenulls=True)
        for name, field in columns.items()
    }
    pivoted_rows = (
        parsed.where(~F.col("_is_array"))
        .select(*metadata_columns, F.explode("_fields").alias("_field", "_cells"))
        .select(
            *metadata_columns, "_field", F.explode("_cells").alias("row_label", "_cell")
        )
        .groupBy(*metadata_columns, "row_label")
        .agg(*(expr.alias(name) for name, expr in pivot_exprs.items()))
    )
    return pivoted_rows.unionByName(array_rows)


def _record(columns: Mapping[str, str]) -> StructType:
    return build_string_schema(columns.values())
