"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

import json
import os
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.rows import require_columns
from tillstar.schemas import INPUT_SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_checked_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_input``, but fail if a declared column is missing instead of reading nulls."""
    require_columns(
        spark.read.parquet(input_path(data_dir, name)), INPUT_SCHEMAS[name].names
    )
    return read_input(spark, data_dir, name)


def read_settings(path: str) -> dict:
    """Read settings from a local JSON file. ``${NAME}`` in a string value expands to that
    environment variable, which keeps passwords and keys out of the file."""

    def expand_env_vars(settings: dict) -> dict:
        strings = {
            name: value for name, value in settings.items() if isinstance(value, str)
        }
        return {
            **settings,
            **{name: os.path.expandvars(text) for name, text in strings.items()},
        }

    return json.loads(
        Path(path).read_text(encoding="utf-8"), object_hook=expand_env_vars
    )


def file_id() -> Column:
    """Return a deterministic ID for a row's source file that increases with modification time."""
    mtime = F.unix_seconds("_metadata.file_modification_time")
    return F.shiftleft(mtime, 31) + F.pmod(
        F.xxhash64("_metadata.file_path"), F.lit(2**31)
    )


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 files into the schema of ``product_files`` and ``sale_time_files``.

    ``delivered_at`` is the file's modification time in UTC.
    """
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return spark.read.text(path, wholetext=True).select(
        file_id().alias("file_id"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("delivered_at"),
        F.col("value").alias("file_text"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of UTF-8 files as ``raw_text``, with their source ``file``.

    ``position`` orders the lines within a file, regardless of how it is split across tasks.
    """
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).where(F.col("value") != "")
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        position.alias("position"),
        F.col("value").alias("raw_text"),
    )


def split_into_deliveries(
    df: DataFrame, time_column: str, num_batches: int
) -> list[DataFrame]:
    """Split a log into batches covering equal time intervals, earliest first.

    ``time_column`` must be a non-null ``timestamp_ntz`` column.
    """
    if num_batches == 1:
        return [df]
    time = F.col(time_column)
    min_time, max_time = df.agg(F.min(time), F.max(time)).first()
    if min_time == max_time:
        return [df]
    start_times = [
        F.lit(str(min_time + (max_time - min_time) * index / num_batches)).cast(
            "timestamp_ntz"
        )
        for index in range(num_batches)
    ]
    batches = [
        df.where((time >= start) & (time < end)) for start, end in pairwise(start_times)
    ]
    return [*batches, df.where(time >= start_times[-1])]
