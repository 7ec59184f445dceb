"""DataFrame helpers to transform and drop columns, and to filter, union and explode rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_CHUNK = 1000

Rule = Callable[[Column], Column]


def apply_rules(frame: DataFrame, /, **rules: Sequence[Rule]) -> DataFrame:
    """Apply each named column's rules in order."""
    return frame.withColumns(
        {name: ruled_column(name, *steps) for name, steps in rules.items()}
    )


@cache
def ruled_column(name: str, *rules: Rule) -> Column:
    """Return column ``name`` with ``rules`` applied. Cached because building an expression takes
    many JVM calls, and every query and micro-batch needs the same few expressions."""
    return reduce(lambda column, rule: rule(column), rules, F.col(f"`{name}`"))


def require_columns(frame: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``frame`` is missing any of ``columns``."""
    missing_cols = [column for column in columns if column not in frame.columns]
    if missing_cols:
        raise ValueError(f"missing columns: {', '.join(missing_cols)}")


def drop_columns(frame: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, raising if any is missing, since that indicates source schema drift."""
    require_columns(frame, columns)
    return frame.drop(*columns)


def all_null(*columns: Column | str) -> Column:
    """Return true where all ``columns`` are null. The columns must have the same type."""
    return F.coalesce(*columns).isNull()


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    reasons = [F.when(condition, reason) for reason, condition in rules.items()]
    return F.coalesce(*reasons) if reasons else F.lit(None).cast("string")


def drop_rows(frame: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Drop rows that match any rule. A null condition does not count as a match."""
    return frame.where(first_matching_rule(rules).isNull())


def with_column_computed_once(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once per row.

    Spark inlines a column's expression into every downstream filter on it, but never inlines a
    generator.
    """
    return frame.withColumn(name, F.explode(F.array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return each ``table_name`` with its row count in column ``name``, including empty tables."""
    return union_by_name(
        df.agg(F.lit(table).alias("table_name"), F.count("*").alias(name))
        for table, df in tables.items()
    )


def expand_range(frame: DataFrame, size_col: str, index_col: str) -> DataFrame:
    """Repeat each row with ``index_col`` ranging from 0 to ``size_col`` - 1.

    Ranges are chunked and repartitioned first, so no single task explodes a large range.
    """
    last_index = F.col(size_col).cast("bigint") - 1
    chunks_df = frame.where(F.col(size_col) > 0).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), last_index, F.lit(RANGE_CHUNK)))
    )
    chunk_end = F.least(F.col(index_col) + (RANGE_CHUNK - 1), last_index)
    # Use an explicit count, or AQE would coalesce partitions that look small before the explode.
    num_partitions = frame.sparkSession.sparkContext.defaultParallelism
    return chunks_df.repartition(num_partitions, *chunks_df.columns).withColumn(
        index_col, F.explode(F.sequence(F.col(index_col), chunk_end))
    )
