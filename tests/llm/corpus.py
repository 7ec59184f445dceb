"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï çödé 𝄞 漢字\u00a0a\x00b\u2028 c",
    "long " * 30_000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic words, with frequencies skewed towards the start of the vocabulary."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        f"{word_id:x}".translate(_DIGITS_TO_LETTERS) for word_id in word_ids
    )


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "oiuzrstnlm")


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, records: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, arrow_schema)
    ).coalesce(2)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    records = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return table(spark, records, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    internal_names = (
        "key _key row node root size score threshold rejected copies copy target offset others"
        " sequence_id piece_id repeated_spans fingerprint host path rule verdict group kept"
    )
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in internal_names.split()
            if name not in df.columns
        }
    )
