"""Shared Spark helpers for corpus operators: keys, Arrow UDF wrappers and scratch tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillstar.session import ship_package
from tillstar.sources.inputs import input_path
from tillstar.sources.storage import ScratchFolder

Columns = Mapping[str, Any]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Stay just under 16 MiB, since buffer sizes are rounded up to a power of two.
_BATCH_BYTES = 15 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, name))


class Workspace(ScratchFolder):
    """Shared scratch space for steps that shuffle an entire corpus.

    Once a step is materialised, its shuffle files are never read again. They are deleted
    immediately, so an operator's peak disk usage is that of its largest step, not of all steps.
    """

    def hold(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().hold(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def keep(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in its own scratch space so it survives cleanup of intermediate data."""
    return Workspace(df.sparkSession).hold(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key() -> Column:
    """Return a 16-byte hash of ``doc_id`` and ``text``, as ``doc_id`` may be null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.left(F.sha2(F.concat_ws(":", doc_id, "text"), 256), F.lit(32)))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    _prepare_executors(spark)
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, emitting one batch per column mapping it yields."""
    _prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches):
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    _prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def _prepare_executors(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    Each task holds several copies of a batch outside the JVM heap, where they cannot spill to disk.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
