"""The sales mart for dashboards: one denormalized row per order, partitioned by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.rows import union_by_name
from tillstar.plans.constraints import ConstraintError, require_no_violations
from tillstar.plans.dimensions import PRODUCTS, SALE_TIMES
from tillstar.plans.star import StarSchema, StarSource, open_star
from tillstar.sources.deliveries import PRODUCT_FILES, SALE_TIME_FILES
from tillstar.sources.storage import ScratchFolder
from tillstar.sources.warehouse import (
    StagedWrite,
    Warehouse,
    partition_name,
    collect_partitions,
)

MART_TABLE = "sales_mart"
PERIOD = ("sale_year", "sale_month")


def publish_sales_mart(
    spark: SparkSession, source: StarSource, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the entire mart and return its rows.

    Includes every order, even those with no dimension match. Orders with a null year or month go
    to a separate partition.
    """
    star = open_star(spark, source)
    warehouse = Warehouse(spark, warehouse_dir)
    staged = warehouse.stage(
        MART_TABLE, _denormalize_orders(star, _get_orders_with_period(star)), PERIOD
    )
    return _commit_if_complete(warehouse, staged, star.orders)


def republish_mart_month(
    spark: SparkSession,
    source: StarSource,
    warehouse_dir: str | None = None,
    year: int | None = 2022,
    month: int | None = 7,
) -> DataFrame:
    """Refresh one month with late-arriving sale times or new prices, and return the full mart.

    An order is updated if its old or new row falls in the month, so orders can move between
    partitions. All other rows are unchanged, and only affected partitions are rewritten.
    ``outcome`` labels each row as ``refreshed``, ``moved_in``, ``moved_out`` or ``kept``.

    Updates come from a published star schema as is, or from a directory's extracts merged with its
    product and sale time deliveries. If the mart does not exist, it is published first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if MART_TABLE not in warehouse.tables():
        publish_sales_mart(spark, source, warehouse.root.uri)
    star = open_star(
        spark, source, delivered={PRODUCTS: PRODUCT_FILES, SALE_TIMES: SALE_TIME_FILES}
    )
    in_month = F.col("sale_year").eqNullSafe(year) & F.col("sale_month").eqNullSafe(
        month
    )
    target_partition = partition_name(sale_year=year, sale_month=month)

    snapshot = warehouse.snapshot()
    previous_keys_df = snapshot.read(MART_TABLE, [target_partition]).select(
        "level_0", F.lit(True).alias("was_in")
    )
    affected_orders_df = (
        _get_orders_with_period(star)
        .join(previous_keys_df, "level_0", "left")
        .where(in_month | F.col("was_in"))
    )
    with ScratchFolder(spark) as scratch:
        updates_df = scratch.hold(_denormalize_orders(star, affected_orders_df))
        stale_df = snapshot.read(MART_TABLE).join(updates_df, "level_0", "left_semi")
        source_partitions = collect_partitions(stale_df, *PERIOD) - {target_partition}
        unchanged_df = snapshot.read(MART_TABLE, source_partitions).join(
            updates_df, "level_0", "left_anti"
        )
        merged_df = updates_df.unionByName(unchanged_df)
        staged = warehouse.stage_partitions(
            MART_TABLE, merged_df, PERIOD, {target_partition, *source_partitions}
        )
        _require_each_order_once(snapshot, staged, target_partition, updates_df)
    warehouse.commit(staged)

    outcome = (
        F.when(in_month & F.col("was_in"), "refreshed")
        .when(in_month, "moved_in")
        .when(F.col("was_in"), "moved_out")
        .otherwise("kept")
    )
    mart_df = warehouse.read(MART_TABLE).join(previous_keys_df, "level_0", "left")
    return mart_df.withColumn("outcome", outcome).drop("was_in")


def _require_each_order_once(
    snapshot: Warehouse,
    staged: StagedWrite,
    target_partition: str,
    updates_df: DataFrame,
) -> None:
    """Raise unless every updated order and every order from other months will appear exactly once."""
    partitions = snapshot.partitions(MART_TABLE)
    actual_dfs = [snapshot.read(MART_TABLE, partitions - staged.replaces), staged.rows]
    expected_dfs = [
        snapshot.read(MART_TABLE, staged.replaces - {target_partition}),
        updates_df,
    ]
    counts_df = union_by_name(
        df.select("level_0", F.lit(copies).alias("copies"))
        for copies, dfs in enumerate((expected_dfs, actual_dfs))
        for df in dfs
    )
    violations_df = (
        counts_df.groupBy("level_0")
        .agg(F.sum("copies").alias("copies"))
        .where("copies <> 1")
    )
    require_no_violations(
        violations_df, "nothing was published, as the mart would lose or repeat orders"
    )


def _get_orders_with_period(star: StarSchema) -> DataFrame:
    return star.with_sale_time(star.orders, *PERIOD, how="left")


def _denormalize_orders(star: StarSchema, orders_df: DataFrame) -> DataFrame:
    with_store_df = star.with_store(orders_df, "country_code", "store_type", how="left")
    return star.with_revenue(with_store_df, how="left").select(
        "level_0",
        *PERIOD,
        "store_code",
        "country_code",
        "store_type",
        "product_code",
        "product_quantity",
        F.col("product_price").alias("price"),
        "revenue",
    )


def _commit_if_complete(
    warehouse: Warehouse, staged: StagedWrite, orders_df: DataFrame
) -> DataFrame:
    rows_read = orders_df.count()
    rows_written = staged.rows.count()
    if rows_read != rows_written:
        raise ConstraintError(
            f"read {rows_read} orders but wrote {rows_written} rows; nothing was published"
        )
    warehouse.commit(staged)
    return staged.rows
