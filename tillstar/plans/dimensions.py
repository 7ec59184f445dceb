"""Names, keys and final types of the five dimensions and the fact table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.identifiers import canonical_uuid
from tillstar.functions.numbers import as_money, as_smallint, coerce_number
from tillstar.functions.retail import availability_flag, weight_class
from tillstar.functions.text import digits_only, fill_null, null_placeholders
from tillstar.operators.duplicates import get_latest_per_key
from tillstar.operators.rows import (
    Rule,
    apply_rules,
    drop_rows,
    first_matching_rule,
    ruled_column,
    with_column_computed_once,
)
from tillstar.plans import cleaning
from tillstar.schemas import ORDER_COLUMNS
from tillstar.sources.warehouse import Warehouse

ORDERS_EXTRACT = "raw_orders"
ORDERS_TABLE = "dim_orders"

# Names of catalogue entries that are known not to be products.
DELISTED_PRODUCT_NAMES = ("LB3D71C025", "VLPCU81M30")

ORDER_BLOCK = "order_block"
ORDERS_PER_BLOCK = 2**24
MAX_ORDER_BLOCKS = 1024

ORDER_RULES = {
    "date_uuid": canonical_uuid,
    "user_uuid": canonical_uuid,
    "product_quantity": as_smallint,
}

DropRules = Callable[[], Mapping[str, Column]]


@dataclass(frozen=True)
class Dimension:
    """Defines how a raw extract is transformed into a typed table with one row per key."""

    table: str
    extract: str
    key: str
    attributes: tuple[str, ...]
    read_key: Rule
    """Parses the key from a raw or cleaned value; returns null if it is not a valid key."""
    clean: Callable[[DataFrame], DataFrame]
    drop_rules: DropRules
    """Conditions under which ``clean`` drops a row, keyed by reason."""
    conform: Callable[[DataFrame], DataFrame] | None = None
    """Casts and derives columns after cleaning."""
    exclusions: DropRules = dict
    """Conditions that exclude a clean row from the star schema, keyed by reason."""
    precedence: tuple[str, ...] = ("row_index",)
    """Columns that identify source rows and order them for deduplication; the last is kept."""

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    def already_clean(self) -> Dimension:
        """Return a copy that skips cleaning for already loaded rows, as it is not idempotent."""
        return replace(self, clean=lambda df: df, drop_rules=dict)

    def key_value(self) -> Column:
        return ruled_column(self.key, self.read_key)

    def drop_reason(self) -> Column:
        """Return the reason a raw row is dropped, or null if it is kept."""
        return first_matching_rule({**self.drop_rules(), **self.exclusions()})

    def unusable_reason(self) -> Column:
        """Return the reason a raw row is rejected from the dimension, or null if it is valid."""
        key_rules = {
            "missing_key": F.isnull(self.key),
            "malformed_key": self.key_value().isNull(),
        }
        return F.coalesce(self.drop_reason(), first_matching_rule(key_rules))

    def typed_rows(self, raw_df: DataFrame) -> DataFrame:
        """Clean and cast the valid rows without deduplicating. Extra columns pass through."""
        exclusions = self.exclusions()
        cleaned_df = self.clean(drop_rows(raw_df, exclusions) if exclusions else raw_df)
        keyed_df = self._with_key(cleaned_df)
        return self.conform(keyed_df) if self.conform else keyed_df

    def build(self, raw_df: DataFrame) -> DataFrame:
        """Build the dimension from the latest valid row per key, ordered by ``precedence``.

        The ``precedence`` columns are retained. Rows not from an extract have a null ``row_index``.
        """
        typed_df = self.typed_rows(raw_df).select(*self.columns, *self.precedence)
        latest_df = get_latest_per_key(typed_df, [self.key], self.precedence)
        if "row_index" not in self.precedence:
            latest_df = latest_df.withColumn("row_index", F.lit(None).cast("bigint"))
        return self.declare_key(latest_df)

    def declare_key(self, df: DataFrame) -> DataFrame:
        """Mark the primary key in the schema metadata, which the warehouse persists."""
        return df.withMetadata(self.key, {"primary_key": True})

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the stored dimension. Raises if the table is loaded but not yet deduplicated."""
        stored_df = warehouse.read(self.table)
        if not stored_df.schema[self.key].metadata.get("primary_key"):
            raise ValueError(
                f"{self.table} has no primary key yet; build the star first"
            )
        return stored_df

    def keys(self, raw_df: DataFrame) -> DataFrame:
        """Return only the distinct keys that ``build`` would produce."""
        return (
            self._with_key(raw_df.where(self.drop_reason().isNull()))
            .select(self.key)
            .distinct()
        )

    def _with_key(self, df: DataFrame) -> DataFrame:
        return with_column_computed_once(df, self.key, self.key_value()).where(
            F.isnotnull(self.key)
        )


def _conform_stores(stores: DataFrame) -> DataFrame:
    return apply_rules(
        stores,
        locality=[fill_null],
        longitude=[coerce_number],
        latitude=[coerce_number],
        staff_numbers=[as_smallint],
    )


def _conform_products(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "product_price": ruled_column("product_price", as_money),
            "product_uuid": ruled_column("product_uuid", canonical_uuid),
            "weight_class": ruled_column("weight", weight_class),
            "still_available": ruled_column("removed", availability_flag),
        }
    )


def _product_exclusions() -> Mapping[str, Column]:
    return {"listed": F.col("product_name").isin(*DELISTED_PRODUCT_NAMES)}


USERS = Dimension(
    table="dim_users",
    extract="raw_users",
    key="user_uuid",
    attributes=(
        "first_name",
        "last_name",
        "date_of_birth",
        "email_address",
        "address",
        "country_code",
        "phone_number",
        "join_date",
    ),
    read_key=canonical_uuid,
    clean=cleaning.clean_users,
    drop_rules=cleaning.user_drop_rules,
)

CARDS = Dimension(
    table="dim_card_details",
    extract="raw_cards",
    key="card_number",
    attributes=("expiry_date", "card_provider", "date_payment_confirmed"),
    read_key=digits_only,
    clean=cleaning.clean_cards,
    drop_rules=cleaning.card_drop_rules,
)

STORES = Dimension(
    table="dim_store_details",
    extract="raw_stores",
    key="store_code",
    attributes=(
        "address",
        "locality",
        "longitude",
        "latitude",
        "staff_numbers",
        "opening_date",
        "store_type",
        "country_code",
        "continent",
    ),
    read_key=null_placeholders,
    clean=cleaning.clean_stores,
    drop_rules=cleaning.store_drop_rules,
    conform=_conform_stores,
)

PRODUCTS = Dimension(
    table="dim_products",
    extract="raw_products",
    key="product_code",
    attributes=(
        "product_name",
        "product_price",
        "weight",
        "weight_class",
        "category",
        "ean",
        "date_added",
        "product_uuid",
        "still_available",
    ),
    read_key=lambda code: code,
    clean=cleaning.clean_products,
    drop_rules=cleaning.product_drop_rules,
    conform=_conform_products,
    exclusions=_product_exclusions,
)

SALE_TIMES = Dimension(
    table="dim_date_times",
    extract="raw_sale_times",
    key="date_uuid",
    attributes=("sale_time", "sale_year", "sale_month", "sale_day", "time_period"),
    read_key=canonical_uuid,
    clean=cleaning.clean_sale_times,
    drop_rules=cleaning.sale_time_drop_rules,
)

DIMENSIONS = (USERS, SALE_TIMES, CARDS, STORES, PRODUCTS)

# Orphan foreign keys to these dimensions are set to null. Other order keys are left unchanged.
REPAIRED_KEY_DIMENSIONS = (SALE_TIMES, USERS)


def unmatched_column_name(dimension: Dimension) -> str:
    """Return the name of the fact table column that preserves a nulled orphan key."""
    return f"unmatched_{dimension.key}"


def cast_orders(raw_df: DataFrame) -> DataFrame:
    """Cast orders, keyed by ``level_0``, to their final types without checking foreign keys."""
    return apply_rules(
        raw_df.select("level_0", *ORDER_COLUMNS),
        **{name: [rule] for name, rule in ORDER_RULES.items()},
    )


def with_order_block(orders: DataFrame) -> DataFrame:
    """Add the ``order_block`` partition column.

    Consecutive order numbers share a block, so changes to recent orders rewrite few partitions.
    Block numbers wrap around, which bounds the partition count even if order numbers are sparse.
    """
    block_index = F.call_function("div", F.col("level_0"), F.lit(ORDERS_PER_BLOCK))
    return orders.withColumn(
        ORDER_BLOCK, F.pmod(block_index, F.lit(MAX_ORDER_BLOCKS)).cast("int")
    )
