"""Select a small subset of a large table by key, without shuffling the rest.

When the key set is too large to broadcast, a regular join shuffles every row of the table. These
helpers prefilter with a Bloom filter of the keys, which has a bounded size and is always
broadcast. It has no false negatives, and only rows that pass it reach the exact join. More keys
raise the false positive rate but do not affect correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import with_column_computed_once

# Maximum Bloom filter size in 64-bit words, one per row (about 50 MB when broadcast).
SCREEN_WORDS = 2**20
PASSED = "_passed"

_KNOWN = "_known"
# Spark treats modulo as nullable and would add a null filter to the keys' plan. A bitmask keeps
# that plan identical for the Bloom filter and the exact join, so its shuffles can be reused.
_WORD = f"(shiftright(_digest, 18) & {SCREEN_WORDS - 1})"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12)
)
_PASSES = f"(({_BITS}) & ~coalesce(_bits, 0L)) = 0"


def flag_key_candidates(
    rows: DataFrame,
    key_cols: Sequence[Column | str],
    keys_df: DataFrame,
    flag_col: str = PASSED,
    how: str = "left",
) -> DataFrame:
    """Add ``flag_col``, true where ``key_cols`` match ``keys_df``, with rare false positives.

    ``key_cols`` must have the same types as the columns of ``keys_df``. Matching is null-safe.
    With ``how="inner"``, the join itself drops most rows that fail the Bloom filter.
    """
    bloom_filter_df = (
        keys_df.select(F.xxhash64(*keys_df.columns).alias("_digest"))
        .groupBy(F.expr(_WORD).alias("_word"))
        .agg(F.bit_or(F.expr(_BITS)).alias("_bits"))
    )
    return (
        with_column_computed_once(rows, "_digest", F.xxhash64(*key_cols))
        .join(F.broadcast(bloom_filter_df), F.expr(f"_word = {_WORD}"), how)
        .withColumn(flag_col, F.expr(_PASSES))
        .drop("_digest", "_word", "_bits")
    )


def flag_key_candidates_sql(rows: str, cell: str, keys_table: str, key: str) -> str:
    """Build ``flag_key_candidates`` as a SQL subquery from two tables and their key expressions."""
    bloom_filter_sql = (
        f"SELECT {_WORD} AS _word, bit_or({_BITS}) AS _bits"
        f" FROM (SELECT xxhash64({key}) AS _digest FROM {keys_table}) GROUP BY {_WORD}"
    )
    return (
        f"(SELECT /*+ BROADCAST(screen) */ *, {_PASSES} AS {PASSED}"
        f" FROM (SELECT *, xxhash64({cell}) AS _digest FROM {rows})"
        f" LEFT JOIN ({bloom_filter_sql}) AS screen ON _word = {_WORD})"
    )


def prefilter_by_keys(
    rows: DataFrame, key_cols: Sequence[Column | str], keys_df: DataFrame
) -> DataFrame:
    """Return rows that pass the Bloom filter. If ``keys_df`` is empty, ``rows`` is not scanned."""
    return (
        flag_key_candidates(rows, key_cols, keys_df, how="inner")
        .where(PASSED)
        .drop(PASSED)
    )


def find_key_candidates(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that pass the Bloom filter of the distinct ``keys_df``, flagging exact matches.

    To split a table, materialize the result once and pass it as ``candidates_df`` to
    ``semi_join_keys`` and ``anti_join_keys``, which would otherwise each recompute it.
    """
    known_keys_df = keys_df.withColumn(_KNOWN, F.lit(True))
    # Spark would push a semi or anti join below the Bloom filter and still shuffle every row.
    return lookup_join(
        prefilter_by_keys(rows, keys_df.columns, keys_df),
        known_keys_df,
        keys_df.columns,
        "left",
    )


def semi_join_keys(
    rows: DataFrame, keys_df: DataFrame, candidates_df: DataFrame | None = None
) -> DataFrame:
    """Return rows with a key in the distinct ``keys_df``. Key column names and types must match."""
    candidates_df = (
        find_key_candidates(rows, keys_df) if candidates_df is None else candidates_df
    )
    return candidates_df.where(F.isnotnull(_KNOWN)).drop(_KNOWN)


def anti_join_keys(
    rows: DataFrame, keys_df: DataFrame, candidates_df: DataFrame | None = None
) -> DataFrame:
    """Return rows that ``semi_join_keys`` excludes. Scans twice without ``candidates_df``."""
    candidates_df = (
        find_key_candidates(rows, keys_df) if candidates_df is None else candidates_df
    )
    false_positives_df = candidates_df.where(F.isnull(_KNOWN)).drop(_KNOWN)
    return (
        flag_key_candidates(rows, keys_df.columns, keys_df)
        .where(~F.col(PASSED))
        .drop(PASSED)
        .unionByName(false_positives_df)
    )
