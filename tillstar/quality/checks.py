"""Validate the raw extracts against the warehouse constraints, before any cleaning or repair.

With ``strict``, a check raises ``ConstraintError`` instead of returning violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.rows import union_by_name
from tillstar.plans import constraints
from tillstar.plans.dimensions import (
    DIMENSIONS,
    ORDERS_EXTRACT,
    REPAIRED_KEY_DIMENSIONS,
)
from tillstar.sources.inputs import read_input
from tillstar.sources.warehouse import Warehouse

TYPE_VIOLATIONS_TABLE = "column_type_violations"


def check_column_types(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return the raw values that cannot be cast to their warehouse type, with row IDs."""

    def find_type_violations(extract: str) -> DataFrame:
        id_column = "level_0" if extract == ORDERS_EXTRACT else "row_index"
        df = read_input(spark, data_dir, extract).withColumns(
            {"table_name": F.lit(extract), "row_id": F.col(id_column)}
        )
        expected_types = constraints.TYPE_CONSTRAINTS[extract]
        return constraints.find_uncastable_values(
            df, expected_types, "table_name", "row_id"
        )

    violations = union_by_name(map(find_type_violations, constraints.TYPE_CONSTRAINTS))
    stored_violations = Warehouse(spark, warehouse_dir).replace(
        TYPE_VIOLATIONS_TABLE, violations
    )
    if strict:
        constraints.require_no_violations(
            stored_violations, "cells cannot take their type"
        )
    return stored_violations


def check_value_lengths(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check string columns against their declared maximum lengths, in one scan per table."""

    def compute_length_stats(extract: str) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(extract).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(max_length).alias("max_allowed"),
                F.count(name).alias("checked"),
                F.count_if(F.length(name) > max_length).alias("too_long"),
                F.max(F.length(name)).alias("longest"),
            )
            for name, max_length in constraints.MAX_LENGTHS[extract].items()
        )
        stats = read_input(spark, data_dir, extract).agg(
            F.array(*column_stats).alias("columns")
        )
        return stats.select(F.inline("columns"))

    lengths = union_by_name(map(compute_length_stats, constraints.MAX_LENGTHS))
    if strict:
        constraints.require_no_violations(
            lengths.where(F.col("too_long") > 0), "values are too long"
        )
    return lengths


def find_overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail ``check_value_lengths``, with a row count for each."""
    violations = union_by_name(
        constraints.find_length_violations(
            read_input(spark, data_dir, extract), extract, extract
        )
        for extract in constraints.MAX_LENGTHS
    )
    return violations.select("table_name", "column_name", "value", "row_count")


def count_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unusable keys per dimension extract, in one pass without shuffling rows."""
    return union_by_name(
        read_input(spark, data_dir, dimension.extract).agg(
            F.lit(dimension.extract).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(dimension.key)).alias("null_keys"),
            F.count_if(F.isnull(dimension.key_value())).alias("unusable_keys"),
        )
        for dimension in DIMENSIONS
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return null and duplicate keys per dimension extract, with their first and last row index."""
    row_bounds = (
        F.min("row_index").alias("first_row"),
        F.max("row_index").alias("last_row"),
    )
    violations = union_by_name(
        constraints.find_null_or_duplicate_keys(
            read_input(spark, data_dir, dimension.extract),
            dimension.key_value(),
            *row_bounds,
        ).withColumn("table_name", F.lit(dimension.extract))
        for dimension in DIMENSIONS
    ).select("table_name", "key_value", "problem", "row_count", "first_row", "last_row")
    if strict:
        constraints.require_no_violations(
            violations, "primary keys are missing or repeated"
        )
    return violations


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the values of the orders' five foreign keys that have no matching dimension row.

    Malformed UUIDs are included. ``strict`` does not raise for unknown stores or products, because
    the warehouse declares no constraint on them.
    """
    orders = read_input(spark, data_dir, ORDERS_EXTRACT).withColumns(
        {dimension.key: F.lower(dimension.key) for dimension in REPAIRED_KEY_DIMENSIONS}
    )
    dimension_keys = {
        dimension.key: dimension.keys(read_input(spark, data_dir, dimension.extract))
        for dimension in DIMENSIONS
    }
    unmatched = constraints.find_unmatched_keys(orders, dimension_keys)
    if strict:
        enforced_keys = [
            key
            for key, severity in constraints.FOREIGN_KEY_SEVERITY.items()
            if severity != constraints.WARNING
        ]
        constraints.require_no_violations(
            unmatched.where(F.col("column_name").isin(enforced_keys)),
            "orders point at nothing",
        )
    return unmatched
