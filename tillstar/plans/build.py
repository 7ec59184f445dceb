"""Build the star schema: cast types, deduplicate by key, repair orphan keys, validate and publish.

Each dimension has a companion ``<table>_set_aside`` table with every excluded raw row and the
reason for its exclusion. Validation failures are recorded in a violations table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import count_rows, union_by_name
from tillstar.operators.screens import semi_join_keys
from tillstar.plans import constraints
from tillstar.plans.dimensions import (
    CARDS,
    DIMENSIONS,
    ORDERS_EXTRACT,
    ORDERS_TABLE,
    PRODUCTS,
    REPAIRED_KEY_DIMENSIONS,
    SALE_TIMES,
    STORES,
    USERS,
    Dimension,
)
from tillstar.plans.facts import FactTable
from tillstar.plans.loads import LOADS, ORDER_NUMBER, load_all_sources, get_load_layer
from tillstar.schemas import EXTRACT_SCHEMAS, ORDER_COLUMNS
from tillstar.session import run_in_parallel
from tillstar.sources.deliveries import (
    CARD_PAGES,
    PRODUCT_FILES,
    SALE_TIME_FILES,
    STORE_RESPONSES,
)
from tillstar.sources.inputs import read_checked_input
from tillstar.sources.storage import ScratchFolder, materialize
from tillstar.sources.warehouse import TableChange, StagedWrite, Warehouse

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), ORDERS_TABLE)
VIOLATIONS_TABLE = "violations"

DELIVERY_KIND_BY_DIMENSION = {
    CARDS: CARD_PAGES,
    STORES: STORE_RESPONSES,
    PRODUCTS: PRODUCT_FILES,
    SALE_TIMES: SALE_TIME_FILES,
}


class ValidationResult(NamedTuple):
    """Staged tables and the violations found in them."""

    tables: Sequence[TableChange]
    violations: StagedWrite


def publish_star(
    warehouse: Warehouse,
    extracts: Mapping[str, DataFrame],
    strict: bool = False,
    marks: Mapping[str, str] | None = None,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Build all six tables from ``extracts``, validate them, and publish them in one commit.

    With ``strict``, a type, length or primary key violation, or an unknown card, raises
    ``ConstraintError`` and leaves the previously published star schema in place.
    """
    spark = warehouse.spark
    raw_dfs = [extracts[dimension.extract] for dimension in dimensions]
    staged = run_in_parallel(
        spark,
        [
            partial(_stage_dimension, warehouse, *args)
            for args in zip(dimensions, raw_dfs)
        ],
    )
    keys = {dimension.key: table.rows for dimension, table in zip(dimensions, staged)}
    tasks = [
        partial(_stage_orders, warehouse, extracts[ORDERS_EXTRACT], keys),
        *(
            partial(_validate_dimension, warehouse, *args)
            for args in zip(dimensions, raw_dfs, staged)
        ),
    ]
    _publish(warehouse, run_in_parallel(spark, tasks), strict, marks)


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six raw extracts from ``data_dir``, keyed by name."""
    read_tasks = [
        partial(read_checked_input, spark, data_dir, name) for name in EXTRACT_SCHEMAS
    ]
    return dict(zip(EXTRACT_SCHEMAS, run_in_parallel(spark, read_tasks)))


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and publish the star schema from the six raw extracts, and summarize its tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = read_extracts(spark, data_dir)
    publish_star(warehouse, extracts, strict)
    return _summarize_star(warehouse, extracts)


def build_star_from_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Like ``build_star_schema``, but directly from the sources that ``load_all_sources`` reads.

    Cards, stores, products and sale times are parsed from their documents, responses and files.
    Deduplication keeps the most recently delivered row per key. Unparseable input is written to
    ``<table>_unreadable``.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def ingest_source(dimension: Dimension) -> DataFrame:
        delivery_kind = DELIVERY_KIND_BY_DIMENSION[dimension]
        parsed_df, unreadable_df = delivery_kind.unpack(
            read_checked_input(spark, data_dir, delivery_kind.source), materialize
        )
        warehouse.replace(f"{dimension.table}_unreadable", unreadable_df)
        return materialize(parsed_df)

    parsed_dfs = run_in_parallel(
        spark,
        [partial(ingest_source, dimension) for dimension in DELIVERY_KIND_BY_DIMENSION],
    )
    extracts = {
        dimension.extract: df
        for dimension, df in zip(DELIVERY_KIND_BY_DIMENSION, parsed_dfs)
    }
    for name in (USERS.extract, ORDERS_EXTRACT):
        extracts[name] = read_checked_input(spark, data_dir, name)
    publish_star(
        warehouse, extracts, strict, dimensions=_dimensions_with_delivery_precedence()
    )
    return _summarize_star(warehouse, extracts)


def build_star_from_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and publish the star schema from the load layer, and summarize its tables.

    Sources are not re-read unless a table has never been loaded, in which case
    ``load_all_sources`` runs first. Deduplication keeps the most recently delivered row per key.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not {load.table for load in LOADS} <= set(get_load_layer(warehouse).tables()):
        load_all_sources(spark, data_dir, warehouse.root.uri)
    snapshot = get_load_layer(warehouse).snapshot()
    tables = {load.table: load.read_with_origin(snapshot) for load in LOADS}
    extracts = {dimension.extract: tables[dimension.table] for dimension in DIMENSIONS}
    extracts[ORDERS_EXTRACT] = tables[ORDERS_TABLE].withColumnRenamed(
        ORDER_NUMBER, "level_0"
    )
    dimensions = [
        (
            extract_dim
            if "row_index" in tables[extract_dim.table].columns
            else delivery_dim
        ).already_clean()
        for extract_dim, delivery_dim in zip(
            DIMENSIONS, _dimensions_with_delivery_precedence()
        )
    ]
    publish_star(warehouse, extracts, strict, dimensions=dimensions)
    return _summarize_star(warehouse, extracts)


def star_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish only ``dim_users``, keyed by ``user_uuid``."""
    return _publish_dimension(spark, data_dir, warehouse_dir, USERS)


def publish_card_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish only ``dim_card_details``, keyed by ``card_number``."""
    return _publish_dimension(spark, data_dir, warehouse_dir, CARDS)


def star_stores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish only ``dim_store_details``, keyed by ``store_code``."""
    return _publish_dimension(spark, data_dir, warehouse_dir, STORES)


def star_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish only ``dim_products``, keyed by ``product_code``."""
    return _publish_dimension(spark, data_dir, warehouse_dir, PRODUCTS)


def star_sale_times(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish only ``dim_date_times``, keyed by ``date_uuid``."""
    return _publish_dimension(spark, data_dir, warehouse_dir, SALE_TIMES)


def star_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish only the fact table, setting orphan date and user keys to null."""
    warehouse = Warehouse(spark, warehouse_dir)

    def read_dimension_keys(dimension: Dimension) -> DataFrame:
        return materialize(
            dimension.keys(read_checked_input(spark, data_dir, dimension.extract))
        )

    key_dfs = run_in_parallel(
        spark,
        [
            partial(read_dimension_keys, dimension)
            for dimension in REPAIRED_KEY_DIMENSIONS
        ],
    )
    raw = read_checked_input(spark, data_dir, ORDERS_EXTRACT)
    keys_by_column = {
        dimension.key: df for dimension, df in zip(REPAIRED_KEY_DIMENSIONS, key_dfs)
    }
    result = _stage_orders(
        warehouse, raw, keys_by_column, f"{ORDERS_TABLE}_{VIOLATIONS_TABLE}"
    )
    _publish(warehouse, [result])
    return result.tables[0].rows.select("level_0", *ORDER_COLUMNS)


def _dimensions_with_delivery_precedence() -> list[Dimension]:
    return [
        (
            replace(dim, precedence=DELIVERY_KIND_BY_DIMENSION[dim].precedence)
            if dim in DELIVERY_KIND_BY_DIMENSION
            else dim
        )
        for dim in DIMENSIONS
    ]


def _publish_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    raw = read_checked_input(spark, data_dir, dimension.extract)
    table = _stage_dimension(warehouse, dimension, raw)
    violations_table = f"{dimension.table}_{VIOLATIONS_TABLE}"
    _publish(
        warehouse,
        [_validate_dimension(warehouse, dimension, raw, table, violations_table)],
    )
    return table.rows.select(*dimension.columns)


def _stage_dimension(
    warehouse: Warehouse, dimension: Dimension, raw: DataFrame
) -> StagedWrite:
    return warehouse.stage(dimension.table, dimension.build(raw))


def _validate_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    raw: DataFrame,
    table: StagedWrite,
    violations_table: str = VIOLATIONS_TABLE,
) -> ValidationResult:
    precedence_cols = dimension.precedence
    unmatched_df = lookup_join(
        raw.select(*precedence_cols),
        table.rows.select(*precedence_cols),
        precedence_cols,
        "left_anti",
    )
    excluded_df = semi_join_keys(raw, unmatched_df.distinct())
    reason = F.coalesce(dimension.unusable_reason(), F.lit("superseded"))
    excluded_table = warehouse.stage(
        f"{table.table}_set_aside", excluded_df.withColumn("reason", reason)
    )
    retained_df = raw.where(dimension.drop_reason().isNull())
    violations = [
        constraints.find_type_violations(retained_df, dimension.extract, table.table),
        constraints.find_length_violations(table.rows, dimension.extract, table.table),
        constraints.find_source_key_violations(excluded_table.rows, dimension),
        constraints.find_primary_key_violations(table.rows, dimension),
    ]
    return ValidationResult(
        [table, excluded_table],
        warehouse.stage(violations_table, union_by_name(violations)),
    )


def _stage_orders(
    warehouse: Warehouse,
    raw: DataFrame,
    keys: Mapping[str, DataFrame],
    violations_table: str = VIOLATIONS_TABLE,
) -> ValidationResult:
    """Stage the orders in two passes: find all invalid values, then write the repaired rows."""
    fact_table = FactTable(warehouse)
    with ScratchFolder(warehouse.spark) as scratch:
        invalid_df = scratch.hold(constraints.find_invalid_order_values(raw, keys))
        unmatched_df = invalid_df.where("unmatched")
        orphan_keys = {
            dim.key: unmatched_df.where(F.col("column_name") == dim.key)
            .select("value")
            .toDF(dim.key)
            for dim in REPAIRED_KEY_DIMENSIONS
        }
        table = fact_table.stage_extract(raw, orphan_keys, invalid_df.count())
        violations_df = constraints.find_order_violations(invalid_df, table.rows)
        return ValidationResult(
            [table, *fact_table.starting_over()],
            warehouse.stage(violations_table, violations_df),
        )


def _publish(
    warehouse: Warehouse,
    results: Sequence[ValidationResult],
    strict: bool = False,
    marks: Mapping[str, str] | None = None,
) -> None:
    """Commit all staged tables. On a blocking violation, commit only the violations and raise."""
    violations = reduce(StagedWrite.plus, (result.violations for result in results))
    blocking_severities = (
        [constraints.FATAL, constraints.ERROR] if strict else [constraints.FATAL]
    )
    try:
        constraints.require_no_violations(
            violations.rows.where(F.col("severity").isin(blocking_severities)),
            f"nothing was published because of violations (see table {violations.table})",
        )
    except constraints.ConstraintError:
        warehouse.commit(violations)
        raise
    warehouse.commit(
        violations,
        *(table for result in results for table in result.tables),
        marks=marks,
    )


def _summarize_star(
    warehouse: Warehouse, extracts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's source and published row counts and the number of orders referencing it.

    An order is linked unless its foreign key is null or a recorded violation, so no join is needed.
    """
    snapshot = warehouse.snapshot()
    extract_by_table = {
        ORDERS_TABLE: ORDERS_EXTRACT,
        **{dim.table: dim.extract for dim in DIMENSIONS},
    }
    tables = {table: snapshot.read(table) for table in extract_by_table}
    raw_dfs = {table: extracts[extract] for table, extract in extract_by_table.items()}

    non_null_counts_df = tables[ORDERS_TABLE].agg(
        *(F.count(dim.key).alias(dim.table) for dim in DIMENSIONS)
    )
    fk_violations_df = snapshot.read(VIOLATIONS_TABLE).where(
        F.col("rule") == "foreign_key"
    )
    column_name = F.col("column_name")
    row_count = F.col("row_count")
    orphan_deductions_df = fk_violations_df.agg(
        *(-F.sum(F.when(column_name == dim.key, row_count)) for dim in DIMENSIONS)
    )
    metrics = {
        "source_rows": count_rows(raw_dfs, "source_rows"),
        "row_count": count_rows(tables, "row_count"),
        "linked_orders": non_null_counts_df.union(orphan_deductions_df).unpivot(
            [], None, "table_name", "linked_orders"
        ),
    }
    sums = (F.sum(name).alias(name) for name in metrics)
    return union_by_name(metrics.values()).groupBy("table_name").agg(*sums)
