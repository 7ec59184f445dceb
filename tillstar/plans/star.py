"""Star schema query interface for reports and analyses: one fact table and five dimensions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.retail import line_revenue, sales_channel
from tillstar.operators.joins import lookup_join
from tillstar.plans.dimensions import (
    CARDS,
    ORDERS_EXTRACT,
    PRODUCTS,
    SALE_TIMES,
    STORES,
    USERS,
    Dimension,
    cast_orders,
)
from tillstar.plans.facts import FactTable
from tillstar.plans.loads import get_load_layer
from tillstar.sources.deliveries import DeliverySpec
from tillstar.sources.inputs import read_input
from tillstar.sources.storage import materialize
from tillstar.sources.warehouse import Warehouse

DeliveryKindMap = Mapping[Dimension, DeliverySpec] | None


class StarSchema(ABC):
    """Six typed tables, each built lazily on first access. Dimensions have one row per key.

    Orders may have orphaned foreign keys, so each query joins only the dimensions it needs. For
    example, an order without a sale time still counts toward its store's totals.
    """

    @abstractmethod
    def _orders(self) -> DataFrame: ...

    @abstractmethod
    def _dimension(self, dimension: Dimension) -> DataFrame: ...

    @cached_property
    def orders(self) -> DataFrame:
        return self._orders()

    @cached_property
    def users(self) -> DataFrame:
        return self._dimension(USERS)

    @cached_property
    def cards(self) -> DataFrame:
        return self._dimension(CARDS)

    @cached_property
    def stores(self) -> DataFrame:
        """The store dimension with a derived sales ``channel`` column."""
        return self._dimension(STORES).withColumn(
            "channel", sales_channel(F.col("store_type"))
        )

    @cached_property
    def products(self) -> DataFrame:
        return self._dimension(PRODUCTS)

    @cached_property
    def sale_times(self) -> DataFrame:
        return self._dimension(SALE_TIMES)

    def with_user(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Join ``columns`` from the user dimension. By default, unmatched rows are dropped."""
        return _join_dimension(
            df, self.users.select(USERS.key, *columns), USERS.key, how
        )

    def with_card(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        return _join_dimension(
            df, self.cards.select(CARDS.key, *columns), CARDS.key, how
        )

    def with_store(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        return _join_dimension(
            df, self.stores.select(STORES.key, *columns), STORES.key, how
        )

    def with_product(
        self, df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        return _join_dimension(
            df, self.products.select(PRODUCTS.key, *columns), PRODUCTS.key, how
        )

    def with_sale_time(
        self, df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        return _join_dimension(
            df, self.sale_times.select(SALE_TIMES.key, *columns), SALE_TIMES.key, how
        )

    def with_revenue(self, orders_df: DataFrame, how: str = "inner") -> DataFrame:
        """Add each order's ``product_price`` and exact ``revenue``."""
        return self.with_product(orders_df, "product_price", how=how).withColumn(
            "revenue", line_revenue(F.col("product_quantity"), F.col("product_price"))
        )

    def product_sales(
        self, orders_df: DataFrame, *group_columns: str, **extra_aggs: Column
    ) -> DataFrame:
        """Aggregate ``order_rows``, ``units`` and exact ``revenue`` per matched product and group.

        The result includes the product attributes. Units are aggregated before the price lookup,
        so best-selling products do not skew the join. ``extra_aggs`` are additional aggregates
        over the same orders.
        """
        totals_df = orders_df.groupBy(*group_columns, PRODUCTS.key).agg(
            F.count("*").alias("order_rows"),
            F.sum("product_quantity").alias("units"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        return self.with_product(totals_df, *PRODUCTS.attributes).withColumn(
            "revenue", line_revenue(F.col("units"), F.col("product_price"))
        )

    def revenue_by(self, store_column: str) -> DataFrame:
        """Return exact ``revenue`` for matched products, grouped by a store dimension column."""
        sales_df = self.product_sales(
            self.with_store(self.orders, store_column), store_column
        )
        return sales_df.groupBy(store_column).agg(F.sum("revenue").alias("revenue"))

    def revenue_in(self, country_code: str) -> DataFrame:
        """Return exact ``revenue`` for matched products in one country, by ``store_type``."""
        group_columns = ("country_code", "store_type")
        orders_df = self.with_store(self.orders, *group_columns).where(
            F.col("country_code") == country_code
        )
        sales_df = self.product_sales(orders_df, *group_columns)
        return sales_df.groupBy(*group_columns).agg(F.sum("revenue").alias("revenue"))


def _join_dimension(
    df: DataFrame, dimension_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    # Dimension keys are never null, so inner joins can skip reading and shuffling null-key rows.
    return lookup_join(
        df.where(F.isnotnull(join_key)) if how == "inner" else df,
        dimension_df,
        join_key,
        how,
    )


class ExtractStarSchema(StarSchema):
    """A star schema built on the fly from raw extracts, which ``read_extract`` returns by name.

    For dimensions in ``delivered``, the latest delivered row per key is upserted over the extract.
    """

    def __init__(
        self,
        read_extract: Callable[[str], DataFrame],
        delivered: DeliveryKindMap = None,
    ) -> None:
        self._read_extract = read_extract
        self._delivered = delivered or {}

    def _orders(self) -> DataFrame:
        return cast_orders(self._read_extract(ORDERS_EXTRACT))

    def _dimension(self, dimension: Dimension) -> DataFrame:
        base_df = dimension.build(self._read_extract(dimension.extract))
        if dimension not in self._delivered:
            return base_df
        spec = self._delivered[dimension]
        parsed_df = spec.unpack(self._read_extract(spec.source)).rows
        updates_df = materialize(
            replace(dimension, precedence=spec.precedence).build(parsed_df)
        )
        unchanged_df = base_df.join(updates_df, dimension.key, "left_anti")
        return unchanged_df.unionByName(updates_df.select(*base_df.columns))


class PublishedStar(StarSchema):
    """A snapshot of a warehouse's published star schema. Avoids cleaning the data on every query."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse.snapshot()

    def _orders(self) -> DataFrame:
        # Restore nulled foreign keys so that orders with no sale time still group into baskets.
        return FactTable(self._warehouse).typed()

    def _dimension(self, dimension: Dimension) -> DataFrame:
        return dimension.read(self._warehouse)


StarSource = str | StarSchema


def open_star(
    spark: SparkSession, source: StarSource, delivered: DeliveryKindMap = None
) -> StarSchema:
    """Open a star schema from a warehouse or raw extract directory. Both give the same results.

    ``delivered`` applies only to an extract directory; see ``ExtractStarSchema``.
    """
    if isinstance(source, StarSchema):
        return source
    warehouse = Warehouse(spark, source)
    if warehouse.exists():
        return PublishedStar(warehouse)
    if get_load_layer(warehouse).exists():
        raise ValueError(
            f"the tables loaded into {source} have no primary key yet; build the star"
        )
    return ExtractStarSchema(partial(read_input, spark, source), delivered)
