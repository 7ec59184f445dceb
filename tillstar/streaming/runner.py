"""Helpers for reading inputs as streams and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import INPUT_SCHEMAS
from tillstar.sources.inputs import input_path, read_input
from tillstar.sources.storage import StoragePath
from tillstar.sources.warehouse import Warehouse

CHUNK_BYTES = 128 * 2**20
# By default Spark ignores a new file that is dated more than a week before the newest.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream."""

    batches: int = 3
    """Approximate number of micro-batches to split the backlog into."""
    max_files_per_batch: int = 1000
    interval: str | None = None
    """Processing-time trigger interval for a long-running query, e.g. ``"1 minute"``. By default,
    the query stops once the backlog is processed."""


CATCH_UP = Pace()


def open_stream(
    warehouse: Warehouse, data_dir: str, name: str, pace: Pace
) -> DataFrame:
    """Stream an input table with its declared schema.

    A directory is read in place as a file source. A single file is replayed as an event log by
    first splitting it into consecutive chunks in the warehouse's landing directory.
    """
    source = StoragePath(warehouse.spark, input_path(data_dir, name))
    if not source.is_folder():
        source = _split_into_chunks(warehouse, data_dir, name, pace.batches)
    max_files = pace.max_files_per_batch
    if pace.interval is None:
        max_files = min(
            max_files, ceil(source.count_files("*.parquet") / pace.batches) or 1
        )
    reader = warehouse.spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=max_files, maxFileAge=MAX_FILE_AGE
    ).parquet(source.uri)


def consume(
    warehouse: Warehouse,
    table: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    pace: Pace,
) -> None:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint for ``table``."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{warehouse.root.uri}/_streams/{table}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table not in warehouse.tables():
        # No data has arrived yet. Process an empty batch to create the table with its schema.
        process_batch(warehouse.empty(stream.schema))


def _split_into_chunks(
    warehouse: Warehouse, data_dir: str, name: str, num_batches: int
) -> StoragePath:
    source_file = StoragePath(warehouse.spark, input_path(data_dir, name))
    landing_dir = warehouse.root / f"_landing/{name}"
    marker_file = (
        landing_dir / f"_landed-{source_file.size()}-{source_file.modified_at()}"
    )
    if not marker_file.exists():
        num_chunks = num_batches * ceil(
            source_file.size() / (num_batches * CHUNK_BYTES)
        )
        source_df = read_input(warehouse.spark, data_dir, name)
        indexed_df = source_df.withColumn("_position", F.col("_metadata.row_index"))
        chunked_df = indexed_df.repartitionByRange(num_chunks, "_position").drop(
            "_position"
        )
        chunked_df.write.mode("append").parquet(landing_dir.uri)
        marker_file.create(source_file.uri)
    return landing_dir
