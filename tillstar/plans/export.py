"""Export the published star schema to a relational database with key and length constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import nullify_orphan_keys
from tillstar.operators.rows import union_by_name
from tillstar.plans.build import publish_star, read_extracts
from tillstar.plans.constraints import MAX_LENGTHS, require_no_violations
from tillstar.plans.dimensions import (
    CARDS,
    DIMENSIONS,
    ORDERS_EXTRACT,
    ORDERS_TABLE,
    SALE_TIMES,
    USERS,
    Dimension,
    unmatched_column_name,
)
from tillstar.session import run_in_parallel
from tillstar.sources import jdbc
from tillstar.sources.inputs import read_settings
from tillstar.sources.storage import ScratchFolder, materialize
from tillstar.sources.warehouse import Warehouse

EXPORT_VIOLATIONS_TABLE = "export_misfits"

# Dimensions referenced by foreign key constraints on orders, and length limits of derived columns.
REFERENCED_DIMENSIONS = (SALE_TIMES, USERS, CARDS)
_DERIVED_LENGTHS = {"weight_class": 50}


def export_star_to_database(
    spark: SparkSession, source: str, database_file: str, strict: bool = False
) -> DataFrame:
    """Run ``export_star`` on a warehouse, or on a star schema built from a folder of extracts."""
    warehouse = Warehouse(spark, source)
    if not warehouse.exists():
        warehouse = Warehouse(spark)
        publish_star(warehouse, read_extracts(spark, source))
    return export_star(warehouse, jdbc.Database(**read_settings(database_file)), strict)


def export_star(
    warehouse: Warehouse, target: jdbc.Database, strict: bool = False
) -> DataFrame:
    """Atomically replace the six tables in ``target`` with a snapshot of the star schema.

    Only business columns are exported. To satisfy the constraints, overlength strings are nulled,
    then dimension rows without a key are dropped, and then orphan foreign keys are nulled. These
    violations are recorded in the warehouse's ``export_misfits`` table. With ``strict``, any
    violation raises an error instead and the database is left unchanged.

    Returns one row per column, read back from the database: its type, maximum length and key role,
    the table's ``row_count``, the non-null count (``filled``), and a control ``total``.
    """
    spark = warehouse.spark
    star = warehouse.snapshot()
    with ScratchFolder(spark) as scratch:
        prepared = run_in_parallel(
            spark,
            [
                partial(_prepare_dimension_export, star, dim, scratch)
                for dim in DIMENSIONS
            ],
        )
        dimensions = {table.name: table.rows for table, _ in prepared}
        tables, violations = zip(
            *prepared, _prepare_orders_export(star, dimensions, scratch)
        )
        all_violations = warehouse.replace(
            EXPORT_VIOLATIONS_TABLE, union_by_name(violations)
        )
        if strict:
            require_no_violations(
                all_violations,
                f"nothing was exported, as values do not fit (see {EXPORT_VIOLATIONS_TABLE})",
            )
        jdbc.replace_tables(target, tables)
        return materialize(
            union_by_name(_read_control_totals(target, table) for table in tables)
        )


def _prepare_dimension_export(
    star: Warehouse, dimension: Dimension, scratch: ScratchFolder
) -> tuple[jdbc.Table, DataFrame]:
    df = dimension.read(star).select(*dimension.columns)
    limits = {**MAX_LENGTHS[dimension.extract], **_DERIVED_LENGTHS}
    limits = {name: limit for name, limit in limits.items() if name in df.columns}
    valid_df, violations = _enforce_length_limits(df, dimension.table, limits)
    outcome = F.when(F.col("column_name") == dimension.key, "row_left_out").otherwise(
        "nulled"
    )
    export_df = scratch.hold(valid_df.dropna(subset=dimension.key))
    table = jdbc.Table(dimension.table, export_df, limits, dimension.key)
    return table, violations.withColumn("outcome", outcome)


def _prepare_orders_export(
    star: Warehouse, dimensions: dict[str, DataFrame], scratch: ScratchFolder
) -> tuple[jdbc.Table, DataFrame]:
    orders = star.read(ORDERS_TABLE)
    limits = MAX_LENGTHS[ORDERS_EXTRACT]
    valid_df, length_violations = _enforce_length_limits(orders, ORDERS_TABLE, limits)
    for dim in REFERENCED_DIMENSIONS:
        valid_df = nullify_orphan_keys(
            valid_df, dimensions[dim.table], dim.key, unmatched_column_name(dim)
        )
    valid_df = scratch.hold(valid_df)
    orphans = valid_df.select(
        *(
            F.col(unmatched_column_name(dim)).alias(dim.key)
            for dim in REFERENCED_DIMENSIONS
        )
    )
    violations = length_violations.unionByName(
        _summarize_violations(orphans, ORDERS_TABLE, "unmatched")
    )
    references = {dim.key: dim.table for dim in REFERENCED_DIMENSIONS}
    table = jdbc.Table(
        ORDERS_TABLE, valid_df.select(*orders.columns), limits, references=references
    )
    return table, violations.withColumn("outcome", F.lit("nulled"))


def _enforce_length_limits(
    df: DataFrame, table: str, limits: dict[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with overlength values set to null, and a summary of those values."""
    checks = {name: F.length(name) <= limit for name, limit in limits.items()}
    invalid_df = df.select(
        *(
            F.when(~is_valid, F.col(name)).alias(name)
            for name, is_valid in checks.items()
        )
    )
    valid_df = df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name, is_valid in checks.items()}
    )
    return valid_df, _summarize_violations(invalid_df, table, "too_long")


def _summarize_violations(invalid_df: DataFrame, table: str, problem: str) -> DataFrame:
    values = invalid_df.unpivot([], None, "column_name", "value").dropna()
    labels = (F.lit(table).alias("table_name"), F.lit(problem).alias("problem"))
    return values.groupBy(*labels, "column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def _read_control_totals(target: jdbc.Database, table: jdbc.Table) -> DataFrame:
    if table.primary_key:
        exported_df = jdbc.read_by_key(target, table)
    else:
        exported_df = jdbc.read_table(
            table.rows.sparkSession, target, table.name, "level_0"
        )
    key_roles = {
        table.primary_key: "primary",
        **dict.fromkeys(table.references, "foreign"),
    }
    column_stats = (
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
            F.lit(table.max_lengths.get(name)).cast("int").alias("max_length"),
            F.lit(key_roles.get(name)).cast("string").alias("key_role"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled"),
            F.sum(_control_total_term(F.col(name), dtype).cast("decimal(38,2)")).alias(
                "total"
            ),
        )
        for name, dtype in table.rows.dtypes
    )
    return exported_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def _control_total_term(col: Column, dtype: str) -> Column:
    """Return a value's contribution to the control total. Doubles are inexact, so are excluded."""
    terms_by_type = {
        "string": F.length(col),
        "date": F.unix_date(col),
        "double": F.lit(None),
    }
    return terms_by_type.get(dtype, col)
