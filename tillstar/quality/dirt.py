"""Profile the raw extracts and quarantine the rows dropped during cleaning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import BLANK_PATTERN, JUNK_PATTERN, MISSING_MARKERS
from tillstar.operators.rows import union_by_name
from tillstar.plans.dimensions import DIMENSIONS, Dimension
from tillstar.schemas import EXTRACT_SCHEMAS, get_string_columns
from tillstar.session import run_in_parallel
from tillstar.sources.inputs import read_input
from tillstar.sources.warehouse import StagedWrite, Warehouse


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write dropped dimension rows in full to ``<extract>_quarantine``; return the drop reasons."""
    warehouse = Warehouse(spark, warehouse_dir)

    def stage_dropped(dimension: Dimension) -> StagedWrite:
        raw = read_input(spark, data_dir, dimension.extract)
        dropped = raw.withColumn("reason", dimension.drop_reason()).where(
            F.isnotnull("reason")
        )
        return warehouse.stage(f"{dimension.extract}_quarantine", dropped)

    writes = run_in_parallel(
        spark, [partial(stage_dropped, dimension) for dimension in DIMENSIONS]
    )
    warehouse.commit(*writes)
    return union_by_name(
        write.rows.select(
            F.lit(dimension.extract).alias("table_name"), "row_index", "reason"
        )
        for dimension, write in zip(DIMENSIONS, writes)
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, placeholder, junk and distinct values in every string column.

    Rows are grouped by value first, so each regex is evaluated only once per distinct value.
    """
    group_keys = ("table_name", "column_name")
    unpivoted = union_by_name(
        read_input(spark, data_dir, extract)
        .unpivot([], get_string_columns(schema), "column_name", "value")
        .withColumn("table_name", F.lit(extract))
        for extract, schema in EXTRACT_SCHEMAS.items()
    )
    value_counts = unpivoted.groupBy(*group_keys, "value").agg(
        F.count("*").alias("cells")
    )

    value = F.col("value")
    conditions = {
        "row_count": F.lit(True),
        "null_cells": value.isNull(),
        "blank_cells": value.rlike(BLANK_PATTERN),
        "marker_cells": value.isin(*MISSING_MARKERS),
        "junk_cells": value.rlike(JUNK_PATTERN),
    }
    profiles = value_counts.groupBy(*group_keys).agg(
        *(
            F.sum(F.when(cond, F.col("cells"))).alias(metric)
            for metric, cond in conditions.items()
        ),
        F.count(value).alias("distinct_values"),
    )
    return (
        _list_extract_string_columns(spark)
        .join(profiles, list(group_keys), "left")
        .fillna(0)
    )


def _list_extract_string_columns(spark: SparkSession) -> DataFrame:
    """Return one row per string column, so that columns of empty tables are reported too."""
    names = [
        F.lit(name)
        for extract, schema in EXTRACT_SCHEMAS.items()
        for column in get_string_columns(schema)
        for name in (extract, column)
    ]
    pairs = F.stack(F.lit(len(names) // 2), *names)
    return spark.range(1, numPartitions=1).select(
        pairs.alias("table_name", "column_name")
    )
