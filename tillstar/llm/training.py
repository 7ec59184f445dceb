"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import sanitize_text
from tillstar.operators.joins import lookup_join

FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation split; false if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null, non-binary and conflicting labels."""
    label = F.col(label_column).cast("int")
    return (
        labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .drop("highest")
    )


@dataclass(frozen=True)
class TrainingSample:
    """A sample of untruncated labelled texts that fits in a single process's memory."""

    texts: pa.Array
    labels: np.ndarray

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int,
        max_bytes: int,
        seed: int,
    ) -> TrainingSample:
        """Sample labelled documents in seeded hash order until either limit is reached.

        ``labels`` comes from ``get_valid_labels``. Rows are deduplicated. Sampling uses only ids
        and sizes, so only the selected texts leave their executors.
        """
        texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
            "draw", F.xxhash64("doc_id", "text", F.lit(seed))
        )
        sizes = texts.select(
            "doc_id", "draw", F.octet_length("text").alias("bytes")
        ).distinct()
        keys = (
            lookup_join(sizes.where(F.col("bytes") <= max_bytes), labels, "doc_id")
            .orderBy("draw")
            .limit(max_documents)
            .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
            .where(F.col("bytes") <= max_bytes)
        )
        sampled = texts.join(F.broadcast(keys), ["doc_id", "draw"]).select(
            "draw", "text", "label"
        )
        table = sampled.distinct().toArrow().sort_by("draw")
        return cls(table["text"].combine_chunks(), table["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))
