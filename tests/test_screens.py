"""Test that prefilters and packed keys, which reduce shuffle size, do not change results."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support import row_multiset, frame, rows, make_uuid
from tillstar.functions.identifiers import pack_uuid, unpack_uuid
from tillstar.operators import screens
from tillstar.operators.rows import apply_rules
from tillstar.plans.constraints import find_primary_key_violations
from tillstar.plans.dimensions import CARDS


@pytest.mark.parametrize("overfull", [False, True])
def test_semi_and_anti_joins_are_exact_at_any_prefilter_saturation(
    spark, monkeypatch, overfull
):
    if overfull:
        monkeypatch.setattr(screens, "_WORD", "pmod(_digest, 1)")
    values = [*range(600), 3, 4, None]
    lookup_keys = [*range(0, 900, 3), None]
    df = frame(spark, key=values)
    keys_df = frame(spark, key=lookup_keys)
    expected_matches = Counter((value,) for value in values if value in lookup_keys)
    assert row_multiset(screens.semi_join_keys(df, keys_df)) == expected_matches
    assert (
        row_multiset(screens.anti_join_keys(df, keys_df))
        == row_multiset(df) - expected_matches
    )


def test_primary_key_check_detects_duplicates_and_single_null(spark):
    cards_df = frame(spark, card_number=["1", "2", "2", None])
    violations_df = find_primary_key_violations(cards_df, CARDS)
    assert row_multiset(violations_df, "value", "row_count") == {
        ("2", 2): 1,
        (None, 1): 1,
    }


def test_uuid_pack_unpack_round_trip(spark):
    keys_df = frame(spark, key=[make_uuid(0), make_uuid(2**32 - 1), None])
    assert rows(apply_rules(keys_df, key=[pack_uuid, unpack_uuid])) == rows(keys_df)
