"""Check duplicate detection against brute-force SQL on the full sample tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.support import assert_same_table
from tillstar.llm import queries, sql


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("similar_embeddings", "embeddings"),
        ("similar_documents", "documents"),
        ("repeated_passages", "documents"),
    ],
)
def test_duplicate_search_matches_reference_sql(spark, data_root, name, table):
    sf_dir = str(data_root / "sf0.01")
    with duckdb.connect(config={"memory_limit": "4GB", "threads": 4}) as connection:
        connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(sql, f"{name.upper()}_SQL")).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sf_dir).toArrow(), expected)
