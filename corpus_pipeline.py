"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.frames import Workspace, read_table
from tillstar.llm.minhash import drop_near_duplicates
from tillstar.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    word_count,
)
from tillstar.llm.packing import pack_pieces
from tillstar.llm.queries import SOURCE_WEIGHTS, classify_toxicity
from tillstar.llm.repeats import remove_repeated_spans
from tillstar.llm.tokens import tokenize_and_chunk

# About fifty short words. Shorter repeats are common phrases rather than copied passages.
MIN_REPEAT_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null texts are kept."""
    scored_df = classify_toxicity(
        spark, _pack_passthrough_columns(docs, "text", "lang"), sf_dir
    )
    return _unpack_passthrough_columns(scored_df.where(~F.col("rejected")), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact or near duplicates, and all texts with no words."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans, drop documents emptied as a result, and recompute ``n_chars``."""
    deduped_df = _unpack_passthrough_columns(
        remove_repeated_spans(
            _pack_passthrough_columns(docs, "doc_id", "text"), MIN_REPEAT_BYTES
        ),
        docs,
    )
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Copies keep the same id."""
    sized_df = _pack_passthrough_columns(docs, "doc_id", "source", "text").withColumn(
        "size", word_count()
    )
    return _unpack_passthrough_columns(
        explode_copies(
            mix_sources(sized_df, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        ),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(tokenize_and_chunk(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each as Parquet in shared scratch."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for _, stage in STAGES:
        previous_workspace = workspace
        workspace = Workspace(spark)
        docs = workspace.hold(stage(spark, docs, sf_dir))
        previous_workspace.discard()
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest the columns an operator does not need in a struct, so it cannot overwrite them."""
    other_cols = [
        f"`{column}`" for column in docs.columns if column not in required_cols
    ]
    return (
        docs.select(*required_cols, F.struct(*other_cols).alias("others"))
        if other_cols
        else docs
    )


def _unpack_passthrough_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``_pack_passthrough_columns``, restoring the columns of ``docs`` in their order."""
    packed_cols = df.schema["others"].dataType.names if "others" in df.columns else []
    return df.select(
        *(
            F.col("others")[name].alias(name) if name in packed_cols else name
            for name in docs.columns
        )
    )
