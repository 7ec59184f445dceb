"""Cleaning rules for string columns: missing-value handling and text normalization."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Corrupted values contain ten consecutive uppercase letters or digits anywhere in the string.
JUNK_PATTERN = "[A-Z0-9]{10}"
# Matches empty or whitespace-only strings, including Unicode whitespace.
BLANK_PATTERN = r"\A\p{IsWhite_Space}*+\z"
# Sentinels that the source systems use for missing values.
MISSING_MARKERS = ("NULL", "N/A", "<NA>")


def _build_alternation_pattern(tokens: Sequence[str]) -> str:
    return "|".join(re.escape(token) for token in tokens)


def _null_if_matches(cell: Column, pattern: str) -> Column:
    return F.when(~cell.rlike(pattern), cell)


def null_sentinels(cell: Column, tokens: Sequence[str] = ("NULL",)) -> Column:
    """Return null if the value exactly matches one of ``tokens``."""
    return F.when(~cell.isin(*tokens), cell)


def null_if_contains(cell: Column, tokens: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return null if the value contains any of ``tokens``."""
    return _null_if_matches(cell, _build_alternation_pattern(tokens))


def null_blank(cell: Column) -> Column:
    """Return null if the value is empty or contains only whitespace."""
    return _null_if_matches(cell, BLANK_PATTERN)


def null_junk(cell: Column, pattern: str = JUNK_PATTERN) -> Column:
    """Replace corrupted values with null. Do not use on long numbers (cards, phones, barcodes)."""
    return _null_if_matches(cell, pattern)


def null_placeholders(cell: Column) -> Column:
    """Apply ``null_blank``, ``null_if_contains`` and ``null_junk`` in a single regex match."""
    return _null_if_matches(
        cell,
        f"{BLANK_PATTERN}|{_build_alternation_pattern(MISSING_MARKERS)}|{JUNK_PATTERN}",
    )


def remap_values(cell: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches using ``mapping``, leaving other values unchanged."""
    result = cell
    for old, new in mapping.items():
        result = F.when(cell == old, new).otherwise(result)
    return result


def fill_null(cell: Column, value: str = "N/A") -> Column:
    """Replace nulls with ``value``."""
    return F.coalesce(cell, F.lit(value))


def digits_only(cell: Column) -> Column:
    """Return the digits 0-9 as a string, preserving leading zeros, or null if there are none."""
    return F.when(cell.rlike("[0-9]"), F.regexp_replace(cell, "[^0-9]+", ""))


def strip_prefix(cell: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``."""
    return F.regexp_replace(cell, rf"\A{re.escape(prefix)}", "")


def flatten_address(address: Column) -> Column:
    """Replace the newlines in a multi-line address with commas."""
    return F.replace(address, F.lit("\n"), F.lit(","))


def drop_last_segment(address: Column) -> Column:
    """Drop the last comma-separated segment (the town). Return ``""`` if there is no comma."""
    return F.regexp_extract(address, r"(?s)\A(.*),", 1)
