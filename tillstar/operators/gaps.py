"""Intraday gaps between events, and sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import timestamp_second_of_day
from tillstar.functions.numbers import integer_divide


def gaps_within_day(
    events_df: DataFrame, day_keys: Sequence[str], second_col: str
) -> DataFrame:
    """Return each day's distinct event seconds with the ``gap`` to the next (null for the last).

    ``day_keys`` must identify a single day, which bounds each window partition to 86,400 rows
    regardless of event volume.
    """
    day_window = Window.partitionBy(*day_keys).orderBy(second_col)
    seconds_df = events_df.select(*day_keys, second_col).distinct()
    return seconds_df.withColumn(
        "gap", F.lead(second_col).over(day_window) - F.col(second_col)
    )


def gap_statistics() -> list[Column]:
    """Return aggregate expressions that summarize the output of ``gaps_within_day``."""
    return [
        F.count("*").alias("moments"),
        F.count("gap").alias("gaps"),
        F.try_divide(F.sum("gap"), F.count("gap")).alias("mean_gap_seconds"),
        F.max("gap").alias("longest_gap_seconds"),
    ]


def merge_sessions(
    intervals_df: DataFrame, key: str, max_gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``first_at``, ``last_at``) that are at most ``max_gap`` apart.

    A single event is a zero-length interval and each resulting session is also an interval, so
    stored sessions can be merged with late-arriving events. ``sum_cols`` are summed per session.

    Intervals that start in the same time bucket of length ``max_gap`` always share a session and
    are pre-aggregated, so the window processes at most one row per bucket, even for a hot key.
    """
    session_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    start = F.col("first_at")
    max_gap_seconds = int(max_gap.total_seconds())
    buckets_df = intervals_df.groupBy(
        key,
        start.cast("date").alias("_day"),
        integer_divide(timestamp_second_of_day(start), max_gap_seconds).alias("_slot"),
    ).agg(*session_aggs)

    key_window = Window.partitionBy(key).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = start > max_previous_end + F.make_dt_interval(
        secs=F.lit(max_gap_seconds)
    )
    return (
        buckets_df.withColumn("_opens", is_new_session)
        .withColumn("_session", F.count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
