"""Extract the six sources from the live systems into a folder of input tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.rows import count_rows, require_columns
from tillstar.plans.connectors import fetch_stores
from tillstar.plans.constraints import require_no_violations
from tillstar.plans.loads import load_all_sources
from tillstar.schemas import INPUT_SCHEMAS
from tillstar.session import run_in_parallel
from tillstar.sources import jdbc, pdf
from tillstar.sources.inputs import (
    input_path,
    read_delivered_files,
    read_input,
    read_settings,
)
from tillstar.sources.rest import HttpClient
from tillstar.sources.storage import StoragePath
from tillstar.sources.warehouse import Warehouse

# Maps source database column names to their names in the input schemas.
DATABASE_COLUMN_NAMES = {"index": "row_index", "1": "col_1"}


@dataclass(frozen=True)
class Sources:
    """Configuration for the retailer's source systems. Folders may be any URI Spark can read."""

    database: jdbc.Database
    users_table: str
    orders_table: str
    card_documents: str
    """A folder of PDF files."""
    product_files: str
    """A folder of CSV files."""
    sale_time_files: str
    """A folder of JSON files."""
    store_count_url: str
    store_url: str
    """URL template for a single store, with a ``{store_number}`` placeholder."""
    decode: pdf.Decoder
    client: HttpClient = field(default_factory=HttpClient)

    @classmethod
    def from_settings(cls, settings: Mapping) -> Sources:
        """Build from settings, with nested fields as mappings and ``decode`` as ``module:name``."""
        resolved = {
            "database": jdbc.Database(**settings["database"]),
            "client": HttpClient(**settings.get("client", {})),
            "decode": resolve_name(settings["decode"]),
        }
        return cls(**{**settings, **resolved})


def extract_sources(spark: SparkSession, sources: Sources, data_dir: str) -> DataFrame:
    """Copy each source's raw data into ``data_dir`` and return the row counts.

    Each system is read once, so loads, checks and reruns all see the same data. The folder is the
    input to ``load_all_sources`` and ``build_star_from_sources``. A source is published there only
    once it is complete, and a rerun fetches only the missing sources. To extract fresh data, use a
    new folder.
    """
    read_from_db = partial(_read_database_table, spark, sources.database)
    readers: dict[str, Callable[[], DataFrame]] = {
        "raw_users": partial(read_from_db, sources.users_table, "raw_users", "index"),
        "raw_orders": partial(
            read_from_db, sources.orders_table, "raw_orders", "level_0"
        ),
        "card_pages": partial(_extract_card_pages, spark, sources),
        "store_responses": partial(
            _fetch_store_responses, spark, sources, f"{data_dir}/_crawl"
        ),
        "product_files": partial(read_delivered_files, spark, sources.product_files),
        "sale_time_files": partial(
            read_delivered_files, spark, sources.sale_time_files
        ),
    }

    def extract_if_missing(name: str) -> None:
        target_path = StoragePath(spark, input_path(data_dir, name))
        if not target_path.exists():
            staging_path = StoragePath(
                spark, f"{data_dir}/_drafts/{name}-{uuid.uuid4().hex}"
            )
            readers[name]().write.parquet(staging_path.uri)
            target_path.adopt(staging_path)

    run_in_parallel(spark, [partial(extract_if_missing, name) for name in readers])
    return count_rows(
        {name: read_input(spark, data_dir, name) for name in readers}, "row_count"
    )


def load_from_live_sources(
    spark: SparkSession,
    data_dir: str,
    sources_file: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Extract the six live sources into ``data_dir``, load them and return each table's row count.

    No table is replaced until every source is extracted, and a rerun resumes an interrupted run.
    """
    extract_sources(spark, Sources.from_settings(read_settings(sources_file)), data_dir)
    return load_all_sources(spark, data_dir, warehouse_dir)


def _read_database_table(
    spark: SparkSession,
    database: jdbc.Database,
    table: str,
    name: str,
    split_column: str,
) -> DataFrame:
    df = jdbc.read_table(spark, database, table, split_column)
    renamed_df = df.withColumnsRenamed(DATABASE_COLUMN_NAMES)
    schema = INPUT_SCHEMAS[name]
    require_columns(renamed_df, schema.names)
    return renamed_df.select(
        *(F.col(column.name).cast(column.dataType) for column in schema)
    )


def _extract_card_pages(spark: SparkSession, sources: Sources) -> DataFrame:
    documents = pdf.read_documents(spark, sources.card_documents)
    pages, failures = pdf.extract_pages(documents, sources.decode)
    require_no_violations(failures, "documents cannot be decoded")
    return pages


def _fetch_store_responses(
    spark: SparkSession, sources: Sources, log_dir: str
) -> DataFrame:
    crawl = spark.range(1, numPartitions=1).select(
        F.col("id").alias("crawl_id"),
        F.lit(sources.store_count_url).alias("count_url"),
        F.lit(sources.store_url).alias("store_url"),
    )
    return fetch_stores(crawl, Warehouse(spark, log_dir), sources.client)
