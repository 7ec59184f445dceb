"""The six load jobs: extract from a source, clean, and overwrite a warehouse table.

Each job takes the input directory and the warehouse directory, and returns the rows of the loaded
table. Without a warehouse directory, it does a dry run in a temporary location.

Loaded tables are cleaned, but have no final types or primary keys yet. They live in a separate
layer, so a load never affects the published star schema; ``build_star_from_loads`` builds the star
schema from that layer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.rows import count_rows, union_by_name
from tillstar.plans.cleaning import clean_orders
from tillstar.plans.dimensions import (
    CARDS,
    ORDERS_EXTRACT,
    ORDERS_TABLE,
    PRODUCTS,
    SALE_TIMES,
    STORES,
    USERS,
    Dimension,
)
from tillstar.plans.runs import JobRun
from tillstar.schemas import ORDER_COLUMNS, PRODUCT_FILE_COLUMNS, SALE_TIME_FILE_COLUMNS
from tillstar.session import run_in_parallel
from tillstar.sources.deliveries import (
    CARD_PAGES,
    PRODUCT_FILES,
    SALE_TIME_FILES,
    STORE_RESPONSES,
    DeliverySpec,
    ParseResult,
    split_complete_rows,
)
from tillstar.sources.inputs import read_checked_input
from tillstar.sources.json_tables import read_json_lines
from tillstar.sources.text_tables import read_csv
from tillstar.sources.warehouse import TableChange, DropTable, CreateView, Warehouse

ORDER_NUMBER = "order_number"


def get_load_layer(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse layer that stores the loaded tables."""
    return Warehouse(warehouse.spark, f"{warehouse.root.uri}/loaded")


@dataclass(frozen=True)
class Load:
    """Loads one source into one table, quarantining malformed input in ``<table>_unreadable``."""

    source: str
    table: str
    clean: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    unpack: Callable[[DataFrame], ParseResult] | None = None
    origin: tuple[str, ...] = ()
    """Lineage columns that the star schema needs to identify rows. Not exposed by the table."""

    @classmethod
    def of_extract(cls, dimension: Dimension, columns: Sequence[str]) -> Load:
        return cls(
            dimension.extract, dimension.table, dimension.clean, ("row_index", *columns)
        )

    @classmethod
    def of_delivery(
        cls, spec: DeliverySpec, dimension: Dimension, columns: Sequence[str]
    ) -> Load:
        output_columns = (*spec.place, *columns)
        origin = tuple(
            column for column in spec.precedence if column not in output_columns
        )
        return cls(
            spec.source,
            dimension.table,
            dimension.clean,
            output_columns,
            spec.unpack,
            origin,
        )

    @property
    def _full_table(self) -> str:
        return f"{self.table}_with_origin"

    @property
    def _lines_table(self) -> str:
        return f"{self.table}_lines"

    def read_with_origin(self, load_layer: Warehouse) -> DataFrame:
        """Read the loaded table, including any ``origin`` columns written by the latest load."""
        return load_layer.read(
            self._full_table if self._full_table in load_layer.tables() else self.table
        )

    def into(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        marks: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the loaded table with the cleaned rows of ``source_df`` and return them."""
        load_layer = get_load_layer(warehouse)
        staged_df, changes = self._stage(load_layer, source_df)
        load_layer.commit(*changes, marks=marks)
        return staged_df.select(*self.columns)

    def _stage(
        self, load_layer: Warehouse, source_df: DataFrame
    ) -> tuple[DataFrame, list[TableChange]]:
        parsed_df, malformed_df = (
            self.unpack(source_df) if self.unpack else (source_df, None)
        )
        cleaned_df = self.clean(parsed_df).select(*self.columns, *self.origin)
        writes = [
            partial(
                load_layer.stage,
                self._full_table if self.origin else self.table,
                cleaned_df,
            )
        ]
        if malformed_df is not None:
            writes.append(
                partial(load_layer.stage, f"{self.table}_unreadable", malformed_df)
            )
        changes = run_in_parallel(load_layer.spark, writes)
        if malformed_df is not None:
            changes.append(DropTable(self._lines_table))
        view = CreateView(
            self.table, f"SELECT {', '.join(self.columns)} FROM {{{self._full_table}}}"
        )
        return changes[0].rows, [
            *changes,
            view if self.origin else DropTable(self._full_table),
        ]

    def run(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> DataFrame:
        source_df = read_checked_input(spark, data_dir, self.source)
        return self.into(Warehouse(spark, warehouse_dir), source_df)


class LineLoad(Load):
    """Loads line-delimited input, parsing each line only once.

    Cleaned rows and malformed lines are stored together in ``<table>_lines``. The target table and
    ``<table>_unreadable`` are views over it.
    """

    @classmethod
    def of_extract(cls, dimension: Dimension, columns: Sequence[str]) -> Load:
        # Exempt malformed lines from the drop rules so that they are always quarantined.
        rules = {
            name: rule & F.col("complete")
            for name, rule in dimension.drop_rules().items()
        }
        clean = partial(dimension.clean, drop_rules=rules)
        return replace(super().of_extract(dimension, columns), clean=clean)

    def _stage(
        self, load_layer: Warehouse, source_df: DataFrame
    ) -> tuple[DataFrame, list[TableChange]]:
        lines_ref = f"{{{self._lines_table}}}"
        quarantine_view = f"{self.table}_unreadable"
        changes = [
            CreateView(
                self.table,
                f"SELECT {', '.join(self.columns)} FROM {lines_ref} WHERE complete",
            ),
            CreateView(
                quarantine_view,
                f"SELECT file, raw_text FROM {lines_ref} WHERE NOT complete",
            ),
            DropTable(self._full_table),
        ]

        def stage_lines(df: DataFrame) -> DataFrame:
            staged = load_layer.stage(self._lines_table, df)
            changes.append(staged)
            return staged.rows

        cleaned_df = self.clean(source_df).select(
            *self.columns, "file", "raw_text", "complete"
        )
        return split_complete_rows(cleaned_df, ["file"], stage_lines).rows, changes


_PRODUCT_COLUMNS = (
    "product_code",
    "product_name",
    "product_price",
    "weight",
    "category",
    "ean",
    "date_added",
    "product_uuid",
    "removed",
)

USER_LOAD = Load.of_extract(USERS, USERS.columns)
CARD_LOAD = Load.of_delivery(CARD_PAGES, CARDS, CARDS.columns)
STORE_LOAD = Load.of_delivery(STORE_RESPONSES, STORES, STORES.columns)
PRODUCT_LOAD = Load.of_delivery(PRODUCT_FILES, PRODUCTS, _PRODUCT_COLUMNS)
ORDER_LOAD = Load(
    ORDERS_EXTRACT,
    ORDERS_TABLE,
    lambda raw_df: clean_orders(raw_df.withColumn(ORDER_NUMBER, raw_df["level_0"])),
    ORDER_COLUMNS,
    origin=(ORDER_NUMBER,),
)
SALE_TIME_LOAD = Load.of_delivery(SALE_TIME_FILES, SALE_TIMES, SALE_TIMES.columns)

LOADS = (USER_LOAD, CARD_LOAD, STORE_LOAD, PRODUCT_LOAD, ORDER_LOAD, SALE_TIME_LOAD)


def load_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the customer extract and load it into ``dim_users``."""
    return USER_LOAD.run(spark, data_dir, warehouse_dir)


def load_cards_from_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Union, clean and load the card tables from all document pages into ``dim_card_details``."""
    return CARD_LOAD.run(spark, data_dir, warehouse_dir)


def load_stores_from_api(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse, clean and load the store API responses into ``dim_store_details``."""
    return STORE_LOAD.run(spark, data_dir, warehouse_dir)


def load_products_from_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse, clean and load the catalogue CSV files into ``dim_products``."""
    return PRODUCT_LOAD.run(spark, data_dir, warehouse_dir)


def load_products_from_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and load the full catalogue extract into ``dim_products``. Use when no files exist."""
    return Load.of_extract(PRODUCTS, _PRODUCT_COLUMNS).run(
        spark, data_dir, warehouse_dir
    )


def load_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every order into ``dim_orders``, dropping the extract's unused columns."""
    return ORDER_LOAD.run(spark, data_dir, warehouse_dir)


def load_sale_times_from_json(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse, clean and load the sale time JSON files into ``dim_date_times``."""
    return SALE_TIME_LOAD.run(spark, data_dir, warehouse_dir)


def load_large_files(
    spark: SparkSession,
    catalogue_path: str,
    sale_times_path: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load exports that are too large for one task into ``dim_products`` and ``dim_date_times``.

    The catalogue is CSV and the sale times are JSON Lines. Each line holds one record with its
    ``row_index``, so even a single file is read in parallel. Malformed lines are quarantined and
    the rest of the file is loaded. Returns the rows of both tables, tagged with ``table_name``.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def run_load(
        load: Load, reader: Callable, path: str, fields: Mapping[str, str]
    ) -> DataFrame:
        lines_df = reader(spark, path, {"row_index": "row_index", **fields})
        indexed_df = lines_df.withColumn(
            "row_index", F.col("row_index").try_cast("bigint")
        )
        return load.into(warehouse, indexed_df).select(
            F.lit(load.table).alias("table_name"), "*"
        )

    product_load = LineLoad.of_extract(PRODUCTS, _PRODUCT_COLUMNS)
    sale_time_load = LineLoad.of_extract(SALE_TIMES, SALE_TIMES.columns)
    steps = [
        partial(run_load, product_load, read_csv, catalogue_path, PRODUCT_FILE_COLUMNS),
        partial(
            run_load,
            sale_time_load,
            read_json_lines,
            sale_times_path,
            SALE_TIME_FILE_COLUMNS,
        ),
    ]
    return union_by_name(run_in_parallel(spark, steps))


def load_all_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all six loads in parallel and return ``rows_written`` for each table.

    Rerunning after an interruption skips the loads that already completed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_layer = get_load_layer(warehouse)
    run = JobRun(load_layer, "load_all_sources", data_dir)

    def run_load(load: Load) -> None:
        load.into(
            warehouse,
            read_checked_input(spark, data_dir, load.source),
            run.mark(load.table),
        )

    run_in_parallel(
        spark,
        [partial(run_load, load) for load in LOADS if not run.is_done(load.table)],
    )
    run.finish()
    return count_rows(
        {load.table: load_layer.read(load.table) for load in LOADS}, "rows_written"
    )
