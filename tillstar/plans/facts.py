"""Storage layout of the fact table, shared by builds, merges, streams and reports.

Corrections are spread across the whole history, so applying each batch in place would rewrite
most of the table. It therefore uses merge-on-read: a *base* table (``_settled``) and a *delta*
table (``_recent``) of changes that override it. ``dim_orders`` is a view that merges the two.

The base table is partitioned by block and ``state``: ``waiting`` (no matching sale time yet),
``cancelled``, or otherwise ``live``. Its date and user keys have been looked up, and orphan keys
are preserved in ``unmatched_`` columns. The delta table stores changes as received.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)

from tillstar.functions.identifiers import UUID_PATTERN
from tillstar.operators.duplicates import get_latest_per_key
from tillstar.operators.joins import lookup_join, anti_join_history
from tillstar.operators.screens import (
    PASSED,
    flag_key_candidates,
    flag_key_candidates_sql,
)
from tillstar.plans.dimensions import (
    ORDER_BLOCK,
    ORDER_RULES,
    ORDERS_EXTRACT,
    ORDERS_TABLE,
    REPAIRED_KEY_DIMENSIONS,
    SALE_TIMES,
    cast_orders,
    unmatched_column_name,
    with_order_block,
)
from tillstar.schemas import EXTRACT_SCHEMAS, ORDER_COLUMNS
from tillstar.sources.warehouse import (
    TableChange,
    DropTable,
    StagedWrite,
    CreateView,
    Warehouse,
)

STATE = "state"
LIVE = "live"
WAITING = "waiting"
CANCELLED = "cancelled"
BASE_PARTITION_COLUMNS = (ORDER_BLOCK, STATE)
VERSION_COLUMNS = ("changed_at", "last_change_id")
# Orphan keys are well-formed UUIDs, so this caps the broadcast at about 50 MB.
MAX_BROADCAST_ORPHANS = 500_000

SOURCE_ORDER_SCHEMA = (
    StructType(
        [EXTRACT_SCHEMAS[ORDERS_EXTRACT][name] for name in ("level_0", *ORDER_COLUMNS)]
    )
    .add("changed_at", TimestampNTZType())
    .add("last_change_id", LongType())
    .add("cancelled", BooleanType())
    .add(ORDER_BLOCK, IntegerType())
)


class FactTable:
    """The orders fact table, stored in warehouse tables prefixed with ``name``."""

    def __init__(self, warehouse: Warehouse, name: str = ORDERS_TABLE) -> None:
        self.warehouse = warehouse
        self.name = name
        self.settled_table = f"{name}_settled"
        self.recent_table = f"{name}_recent"
        self.totals_table = f"{name}_by_store"
        self.relinked_table = f"{name}_relinked"
        self.extract_mark = f"{name}/extract"

    def typed(self) -> DataFrame:
        """Return the current orders with their final types, retaining orphan keys."""
        snapshot = self.warehouse.snapshot()
        tables = snapshot.tables()
        if self.name not in tables:
            raise LookupError(
                f"no table {self.name} in {snapshot.root.uri}; build the star first"
            )
        if self.settled_table in tables:
            restored_keys = {
                dimension.key: F.coalesce(
                    dimension.key, unmatched_column_name(dimension)
                )
                for dimension in REPAIRED_KEY_DIMENSIONS
            }
            stored_df = snapshot.read(self.settled_table).where(
                F.col(STATE) != CANCELLED
            )
            base_df = stored_df.withColumns(restored_keys).select(
                "level_0", *ORDER_COLUMNS
            )
        else:
            base_df = cast_orders(snapshot.empty(SOURCE_ORDER_SCHEMA))
        if not snapshot.partitions(self.recent_table):
            return base_df
        delta_df = snapshot.read(self.recent_table).drop("was")
        upserts = get_latest_per_key(delta_df, ["level_0"], VERSION_COLUMNS).where(
            ~F.col("cancelled")
        )
        return base_df.join(delta_df, "level_0", "left_anti").unionByName(
            cast_orders(upserts)
        )

    def parts(
        self, blocks: Collection[str] | None = None, skip_extract: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the base and delta rows with their source values, optionally filtered by block.

        ``skip_extract`` excludes the folders written by the extract, which have no changed orders.
        """
        snapshot = self.warehouse.snapshot()
        delta_df = snapshot.read(
            self.recent_table, blocks, like=SOURCE_ORDER_SCHEMA
        ).drop("was")
        if self.settled_table not in snapshot.tables():
            return snapshot.empty(SOURCE_ORDER_SCHEMA), delta_df
        folders = snapshot.folders(
            self.settled_table, None if blocks is None else list_base_partitions(blocks)
        )
        if skip_extract:
            folders = folders.difference(
                snapshot.marks().get(self.extract_mark, "").split()
            )
        stored_df = snapshot.read(self.settled_table, folders)
        unmatched_cols = {
            dim.key: [unmatched_column_name(dim)] for dim in REPAIRED_KEY_DIMENSIONS
        }
        source_values = {
            name: F.coalesce(f"sent_{name}", name, *unmatched_cols.get(name, ()))
            for name in ORDER_RULES
        }
        base_df = stored_df.withColumns(
            {**source_values, "cancelled": F.col(STATE) == CANCELLED}
        )
        return base_df.select(*SOURCE_ORDER_SCHEMA.names), delta_df

    def orphan_keys(self, orders: DataFrame) -> dict[str, DataFrame]:
        """Return orphan date and user keys in ``orders``, skipping dimensions not yet stored."""
        typed_df = cast_orders(orders)
        tables = self.warehouse.tables()
        return {
            dim.key: anti_join_history(
                typed_df.select(dim.key).dropna().distinct(),
                dim.read(self.warehouse),
                [dim.key],
            )
            for dim in REPAIRED_KEY_DIMENSIONS
            if dim.table in tables
        }

    def stage_extract(
        self,
        raw_df: DataFrame,
        orphans: Mapping[str, DataFrame],
        orphan_count: int | None = None,
    ) -> StagedWrite:
        """Stage a full extract as the base table, setting keys found in ``orphans`` to null.

        If the orphan count is known to be small, the keys are broadcast to avoid shuffling the
        orders. Otherwise only orders that may have an orphan key are shuffled.
        """
        source_df = (
            with_order_block(raw_df)
            .withColumn("cancelled", F.lit(False))
            .to(SOURCE_ORDER_SCHEMA)
        )
        if (
            not orphans
            or orphan_count is not None
            and orphan_count <= MAX_BROADCAST_ORPHANS
        ):
            base_df = conform_orders(
                source_df, {key: F.broadcast(values) for key, values in orphans.items()}
            )
        else:
            candidates_df, valid_df = _split_orphan_candidates(source_df, orphans)
            repaired_df = conform_orders(candidates_df, orphans).hint(
                "rebalance", *BASE_PARTITION_COLUMNS
            )
            base_df = conform_orders(valid_df, {}).unionByName(repaired_df)
        staged = self.warehouse.stage(
            self.settled_table, base_df, BASE_PARTITION_COLUMNS, in_order=True
        )
        return replace(staged, marks={self.extract_mark: " ".join(staged.folders)})

    def starting_over(self) -> list[TableChange]:
        """Return changes to commit with a staged extract: reset the view, drop derived tables."""
        derived_tables = (self.recent_table, self.totals_table, self.relinked_table)
        return [
            self.view([self.settled_table], derived_tables),
            *map(DropTable, derived_tables),
        ]

    def view(self, added: Collection[str], dropped: Collection[str] = ()) -> CreateView:
        """Return the SQL view definition for a commit that adds and drops the given tables."""
        tables = {*self.warehouse.tables(), *added}.difference(dropped)
        queries = []
        if self.settled_table in tables:
            queries.append(self._settled_orders_sql(tables))
        if self.recent_table in tables:
            queries.append(self._recent_orders_sql(tables))
        return CreateView(self.name, " UNION ALL ".join(queries))

    def _settled_orders_sql(self, tables: Collection[str]) -> str:
        base_ref = f"{{{self.settled_table}}}"
        delta_ref = f"{{{self.recent_table}}}"
        select = f"SELECT level_0, {', '.join(ORDER_COLUMNS)}"
        not_cancelled = f"{STATE} <> '{CANCELLED}'"
        if self.recent_table not in tables:
            return f"{select} FROM {base_ref} WHERE {not_cancelled}"
        flagged = flag_key_candidates_sql(base_ref, "level_0", delta_ref, "level_0")
        return (
            f"{select} FROM {flagged} WHERE {not_cancelled} AND NOT {PASSED}"
            f" UNION ALL {select} FROM {flagged}"
            f" LEFT JOIN (SELECT level_0 AS changed FROM {delta_ref}) ON level_0 = changed"
            f" WHERE {not_cancelled} AND {PASSED} AND changed IS NULL"
        )

    def _recent_orders_sql(self, tables: Collection[str]) -> str:
        exprs = {name: f"sent.{name}" for name in ("level_0", *ORDER_COLUMNS)}
        exprs["product_quantity"] = "try_cast(product_quantity AS SMALLINT)"
        uuid_regex = UUID_PATTERN.replace("{", "{{").replace("}", "}}")
        joins = ""
        for table, key in ((dim.table, dim.key) for dim in REPAIRED_KEY_DIMENSIONS):
            exprs[key] = (
                f"if(sent.{key} RLIKE r'{uuid_regex}', lower(sent.{key}), NULL)"
            )
            if table in tables:
                flagged = flag_key_candidates_sql(
                    f"{{{table}}}", key, f"{{{self.recent_table}}}", f"lower({key})"
                )
                dimension_keys = f"(SELECT {key} FROM {flagged} WHERE {PASSED})"
                joins += f" LEFT JOIN {dimension_keys} AS {table} ON {table}.{key} <=> {exprs[key]}"
                exprs[key] = f"{table}.{key}"
        latest_changes = (
            f"SELECT inline(array(max_by(struct(*), struct({', '.join(VERSION_COLUMNS)}))))"
            f" FROM {{{self.recent_table}}} GROUP BY level_0"
        )
        columns = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
        return f"SELECT {columns} FROM ({latest_changes}) AS sent{joins} WHERE NOT cancelled"


def list_base_partitions(blocks: Collection[str]) -> list[str]:
    """Return the base table's partition paths for the given blocks."""
    return [
        f"{block}/{STATE}={state}"
        for block in blocks
        for state in (LIVE, WAITING, CANCELLED)
    ]


def conform_orders(source_df: DataFrame, orphans: Mapping[str, DataFrame]) -> DataFrame:
    """Cast orders and null the date and user keys found in ``orphans``, which must be distinct.

    If casting changes a value, the original is kept in a ``sent_`` column so no data is lost.
    """
    originals = {f"sent_{name}": F.col(name) for name in ORDER_RULES}
    originals_if_changed = {
        sent_col: F.nullif(sent_col, col) for sent_col, col in originals.items()
    }
    typed_cols = {name: rule(F.col(name)) for name, rule in ORDER_RULES.items()}
    orders = source_df.withColumns({**typed_cols, **originals}).withColumns(
        originals_if_changed
    )
    for dimension in REPAIRED_KEY_DIMENSIONS:
        key = dimension.key
        unmatched_col = unmatched_column_name(dimension)
        if key in orphans:
            orders = lookup_join(
                orders,
                orphans[key].select(key, F.col(key).alias(unmatched_col)),
                key,
                "left",
            )
            orders = orders.withColumn(key, F.when(F.isnull(unmatched_col), F.col(key)))
        else:
            orders = orders.withColumn(unmatched_col, F.lit(None).cast("string"))
    is_waiting = F.isnotnull(unmatched_column_name(SALE_TIMES))
    state = (
        F.when(F.col("cancelled"), CANCELLED).when(is_waiting, WAITING).otherwise(LIVE)
    )
    return orders.withColumn(STATE, state).drop("cancelled")


def _split_orphan_candidates(
    source_df: DataFrame, orphans: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split orders into those that may have a key in ``orphans`` and those that cannot."""
    flags = {key: f"_suspect_{key}" for key in orphans}
    for key, flag in flags.items():
        source_df = flag_key_candidates(
            source_df, [ORDER_RULES[key](F.col(key))], orphans[key].select(key), flag
        )
    is_candidate = F.expr(" OR ".join(flags.values()))
    return source_df.where(is_candidate).drop(*flags.values()), source_df.where(
        ~is_candidate
    ).drop(*flags.values())
