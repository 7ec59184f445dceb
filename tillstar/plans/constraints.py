"""Warehouse constraint checks, implemented as queries that return the violations.

Parquet does not enforce constraints, so they are checked after staging and before publishing. Each
``find_*_violations`` function returns ``table_name``, ``column_name``, ``rule``, ``value``,
``row_count`` and ``severity``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_date
from tillstar.functions.identifiers import canonical_uuid, is_uuid
from tillstar.functions.numbers import (
    PLAIN_DECIMAL,
    as_smallint,
    digits_as_number,
    strip_currency,
)
from tillstar.functions.retail import weight_to_kg
from tillstar.functions.text import BLANK_PATTERN, MISSING_MARKERS
from tillstar.operators.rows import union_by_name
from tillstar.operators.screens import prefilter_by_keys
from tillstar.plans.cleaning import EMPTY_OR_NULL
from tillstar.plans.dimensions import (
    CARDS,
    ORDERS_EXTRACT,
    ORDERS_TABLE,
    PRODUCTS,
    REPAIRED_KEY_DIMENSIONS,
    SALE_TIMES,
    STORES,
    USERS,
    Dimension,
    unmatched_column_name,
)
from tillstar.schemas import get_string_columns

WARNING = "warning"
"""Informational; never fails a run."""
ERROR = "error"
"""A declared constraint is violated; fails the run in strict mode."""
FATAL = "fatal"
"""Reports would be incorrect; always fails the run."""

MAX_ERROR_EXAMPLES = 5


class TypeConstraint(NamedTuple):
    name: str
    accepts: Callable[[Column], Column]


_UUID = TypeConstraint("uuid", is_uuid)
_DATE = TypeConstraint("date", lambda col: F.isnotnull(parse_date(col)))
_NUMBER = TypeConstraint("number", lambda col: col.rlike(PLAIN_DECIMAL))
_PRICE = TypeConstraint("number", lambda col: strip_currency(col).rlike(PLAIN_DECIMAL))
_QUANTITY = TypeConstraint("smallint", lambda col: F.isnotnull(as_smallint(col)))
_HEADCOUNT = TypeConstraint(
    "smallint", lambda col: F.isnotnull(digits_as_number(col, "smallint"))
)

# Expected warehouse types for columns that are not plain text.
TYPE_CONSTRAINTS = {
    "raw_orders": {
        "date_uuid": _UUID,
        "user_uuid": _UUID,
        "product_quantity": _QUANTITY,
    },
    "raw_users": {"user_uuid": _UUID, "date_of_birth": _DATE, "join_date": _DATE},
    "raw_cards": {"date_payment_confirmed": _DATE},
    "raw_stores": {
        "longitude": _NUMBER,
        "latitude": _NUMBER,
        "staff_numbers": _HEADCOUNT,
        "opening_date": _DATE,
    },
    "raw_products": {
        "product_uuid": _UUID,
        "product_price": _PRICE,
        "date_added": _DATE,
    },
    "raw_sale_times": {"date_uuid": _UUID},
}

# Free-text columns parsed on a best-effort basis. Unparseable values only produce warnings.
BEST_EFFORT_TYPES = {
    "raw_products": {
        "weight": TypeConstraint("weight", lambda col: F.isnotnull(weight_to_kg(col)))
    }
}

# Maximum length, in characters, of the warehouse's string columns.
MAX_LENGTHS = {
    "raw_orders": {"card_number": 40, "store_code": 40, "product_code": 40},
    "raw_users": {"first_name": 40, "last_name": 40, "country_code": 10},
    "raw_cards": {"card_number": 30, "expiry_date": 15},
    "raw_stores": {
        "store_code": 25,
        "locality": 25,
        "continent": 25,
        "address": 255,
        "country_code": 255,
        "store_type": 255,
    },
    "raw_products": {"ean": 50, "product_code": 50},
    "raw_sale_times": {"time_period": 15},
}

# Severity when an order's foreign key has no match in its dimension. Date and user keys are
# repaired before the check, so any remaining orphan is fatal.
FOREIGN_KEY_SEVERITY = {
    SALE_TIMES.key: FATAL,
    USERS.key: FATAL,
    CARDS.key: ERROR,
    STORES.key: WARNING,
    PRODUCTS.key: WARNING,
}


class ConstraintError(ValueError):
    """Raised when the data violates a constraint that the caller chose to enforce."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with a few examples if ``violations`` is not empty.

    The examples omit the offending values, which may be card numbers or names, because error
    messages end up in logs.
    """
    examples = violations.drop("value", "cell", "key_value").take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def find_uncastable_values(
    df: DataFrame, types: Mapping[str, TypeConstraint], *id_cols: str
) -> DataFrame:
    """Return ``column_name``, ``expected`` and ``cell`` for each non-empty, uncastable value."""
    checks = []
    for name, constraint in types.items():
        text = F.col(name).cast("string")
        is_invalid = ~constraint.accepts(F.col(name)) & ~text.isin(*EMPTY_OR_NULL)
        checks += [F.lit(name), F.lit(constraint.name), F.when(is_invalid, text)]
    stacked = F.stack(F.lit(len(types)), *checks)
    unpivoted = df.select(*id_cols, stacked.alias("column_name", "expected", "cell"))
    return unpivoted.where(F.isnotnull("cell"))


def find_null_or_duplicate_keys(
    df: DataFrame, key: Column, *extra_aggs: Column
) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its ``row_count`` and ``extra_aggs``."""
    is_missing = F.isnull("key_value")
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .where(is_missing | (F.col("row_count") > 1))
        .withColumn("problem", F.when(is_missing, "missing").otherwise("repeated"))
    )


def find_unmatched_keys(
    orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``column_name``, ``key_value`` and ``order_rows`` for each orphan foreign key.

    ``dimensions`` maps key columns to tables. All columns are checked in one scan, and orders are
    aggregated by value first so that hot keys do not skew the join.
    """
    join_keys = ["column_name", "key_value"]
    key_counts = (
        orders.unpivot([], list(dimensions), *join_keys)
        .where(F.isnotnull("key_value"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("order_rows"))
    )
    dimension_keys = union_by_name(
        table.select(F.lit(key), key).toDF(*join_keys)
        for key, table in dimensions.items()
    )
    return key_counts.join(dimension_keys, join_keys, "left_anti")


def find_type_violations(raw_df: DataFrame, extract: str, table: str) -> DataFrame:
    """Return string values that become null when cast, ignoring missing-value placeholders."""
    declared_types = TYPE_CONSTRAINTS[extract]
    string_cols = get_string_columns(raw_df.schema)
    types = {**declared_types, **BEST_EFFORT_TYPES.get(extract, {})}
    already_typed = {
        name: F.lit(None).cast("string") for name in types if name not in string_cols
    }
    uncastable = find_uncastable_values(raw_df.withColumns(already_typed), types)
    invalid = uncastable.where(_has_value(F.col("cell")))
    severity = F.when(F.col("column_name").isin(*declared_types), ERROR).otherwise(
        WARNING
    )
    return _label_violations(
        invalid.groupBy("column_name", "cell").count(), table, "type", severity
    )


def find_length_violations(typed_df: DataFrame, extract: str, table: str) -> DataFrame:
    """Return values that exceed their maximum length. They are still stored untruncated."""
    limits = MAX_LENGTHS[extract]
    too_long = typed_df.select(
        *(
            F.when(F.length(name) > limit, F.col(name)).alias(name)
            for name, limit in limits.items()
        )
    )
    values = too_long.unpivot([], list(limits), "column_name", "value").dropna()
    return _label_violations(
        values.groupBy("column_name", "value").count(), table, "length", ERROR
    )


def find_source_key_violations(
    rejected_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Report clean rows rejected to enforce the primary key. A null value means no valid key."""
    key_reasons = ("missing_key", "malformed_key", "superseded")
    key_rejects = rejected_df.where(F.col("reason").isin(*key_reasons))
    counts = key_rejects.groupBy(F.lit(dimension.key), dimension.key_value()).count()
    return _label_violations(counts, dimension.table, "source_key", ERROR)


def find_primary_key_violations(typed_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return null or duplicate keys in a built dimension.

    Key hashes are counted first, so only potential duplicates are shuffled as full keys and a
    valid table is scanned only once.
    """
    key = F.col(dimension.key)
    key_hash = F.when(key.isNotNull(), F.xxhash64(key))
    candidates = find_null_or_duplicate_keys(typed_df, key_hash).select("key_value")
    invalid_keys = find_null_or_duplicate_keys(
        prefilter_by_keys(typed_df.select(key), [key_hash], candidates), key
    )
    counts = invalid_keys.select(F.lit(dimension.key), "key_value", "row_count")
    return _label_violations(counts, dimension.table, "primary_key", FATAL)


def find_invalid_order_values(
    raw_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each ``value`` in the orders that is ``malformed``, ``too_long`` or ``unmatched``.

    ``dimensions`` maps the foreign key columns to check to their tables. This is the only scan
    the fact table checks need. Orders are first aggregated by ``column_name`` and value into
    ``row_count`` so that hot keys do not skew the join.
    """
    limits = MAX_LENGTHS[ORDERS_EXTRACT]
    uuid_cols = [dimension.key for dimension in REPAIRED_KEY_DIMENSIONS]
    quantity = F.col("product_quantity")
    value_exprs = {
        **{key: F.coalesce(canonical_uuid(F.col(key)), key) for key in uuid_cols},
        **{
            name: (
                F.col(name)
                if name in dimensions
                else F.when(F.length(name) > limit, F.col(name))
            )
            for name, limit in limits.items()
        },
        "product_quantity": F.when(
            as_smallint(quantity).isNull(), quantity.cast("string")
        ),
    }
    join_keys = ["column_name", "value"]
    counts = (
        raw_df.withColumns(value_exprs)
        .unpivot([], list(value_exprs), *join_keys)
        .dropna()
        .groupBy(*join_keys)
        .count()
    )
    dimension_keys = union_by_name(
        table.select(F.lit(key), key, F.lit(True)).toDF(*join_keys, "known")
        for key, table in dimensions.items()
    )
    column, value = map(F.col, join_keys)
    is_malformed = (column == "product_quantity") | (
        column.isin(uuid_cols) & ~is_uuid(value)
    )
    checks = {
        "malformed": F.isnull("known") & is_malformed,
        "too_long": F.length(value) > _lookup_by_column_name(limits),
        "unmatched": F.isnull("known") & column.isin(*dimensions) & ~is_malformed,
    }
    joined = counts.withColumnRenamed("count", "row_count").join(
        dimension_keys, join_keys, "left"
    )
    return joined.withColumns(checks).where(" OR ".join(checks)).drop("known")


def find_order_violations(invalid_df: DataFrame, repaired_df: DataFrame) -> DataFrame:
    """Report ``find_invalid_order_values`` results and any orphan keys left in ``repaired_df``."""
    unmatched_cols = {
        dim.key: unmatched_column_name(dim) for dim in REPAIRED_KEY_DIMENSIONS
    }
    is_repaired = F.col("column_name").isin(*unmatched_cols)
    is_malformed = F.col("malformed")
    is_unmatched = F.col("unmatched")

    def filter_values(condition: Column) -> DataFrame:
        return invalid_df.where(condition).select("column_name", "value", "row_count")

    def sum_by_column(counts: DataFrame) -> DataFrame:
        per_column = counts.groupBy("column_name", F.lit(None).cast("string"))
        return per_column.agg(F.sum("row_count").alias("total")).where(
            F.col("total") != 0
        )

    repair_offsets = repaired_df.agg(
        *((-F.count(col)).alias(key) for key, col in unmatched_cols.items())
    )
    remaining_orphans = union_by_name(
        [
            filter_values(is_repaired & is_unmatched),
            repair_offsets.unpivot([], None, "column_name", "row_count"),
        ]
    )
    violations = [
        (filter_values(is_malformed & _has_value(F.col("value"))), "type", ERROR),
        (filter_values(F.col("too_long")), "length", ERROR),
        (
            sum_by_column(filter_values(is_repaired & (is_malformed | is_unmatched))),
            "nulled_key",
            WARNING,
        ),
        (
            filter_values(is_unmatched & ~is_repaired),
            "foreign_key",
            _lookup_by_column_name(FOREIGN_KEY_SEVERITY),
        ),
        (sum_by_column(remaining_orphans), "foreign_key", FATAL),
    ]
    return union_by_name(
        _label_violations(counts, ORDERS_TABLE, *labels)
        for counts, *labels in violations
    )


def _has_value(col: Column) -> Column:
    return ~col.isin(*EMPTY_OR_NULL, *MISSING_MARKERS) & ~col.rlike(BLANK_PATTERN)


def _lookup_by_column_name(values: Mapping[str, object]) -> Column:
    return F.create_map(*map(F.lit, chain(*values.items())))[F.col("column_name")]


def _label_violations(
    counts: DataFrame, table: str, rule: str, severity: str | Column
) -> DataFrame:
    """Add the table name, rule and severity to (column name, value, count) rows."""
    return counts.toDF("column_name", "value", "row_count").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit(rule).alias("rule"),
        "value",
        "row_count",
        F.lit(severity).alias("severity"),
    )
