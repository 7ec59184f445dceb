"""Toxicity scoring with a text CNN, and document filtering with per-language thresholds.

Scores depend only on the text. The model is more confident in languages with more training data, so
each language gets its own threshold, calibrated on held-out labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import make_arrow_udf, keep, sanitize_text
from tillstar.llm.text_cnn import TextCnn
from tillstar.llm.training import TrainingSample, get_valid_labels
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import with_column_computed_once

DEFAULT_THRESHOLD = 0.5
# One in this many labelled documents is held out from training for calibration.
CALIBRATION_FOLDS = 8
THRESHOLD_STEPS = 50
# Penalty, in errors, per unit of distance from the default. Regularises languages with few labels.
ERRORS_PER_SHIFT = 4.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_documents: int = 12_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> TextCnn:
    """Train a CNN on a labelled sample capped at ``max_documents`` and ``max_bytes`` in total."""
    train_labels = get_valid_labels(labels, label_column).where(~_is_calibration_row())
    sample = TrainingSample.draw(docs, train_labels, max_documents, max_bytes, seed)
    # Add the empty text as a non-toxic example, so a model trained without labels rejects nothing.
    empty = pa.array([""], sample.texts.type)
    sample = TrainingSample(
        pa.concat_arrays([sample.texts, empty]), np.append(sample.labels, 0)
    )
    # Collecting the sample left several copies of it in Arrow's memory pool.
    pa.default_memory_pool().release_unused()
    return TextCnn.fit(sample, np.random.default_rng(seed))


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic.

    Null text is scored as an empty string. An existing ``score`` column is replaced, and other
    columns pass through. The broadcast model has at most a million rows of 32 bytes.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        spark,
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "double",
    )
    return with_column_computed_once(docs, "score", score_udf(sanitize_text()))


def calibrate_thresholds(
    docs: DataFrame, labels: DataFrame, model: TextCnn, label_column: str = "toxic"
) -> DataFrame:
    """Return the ``threshold`` that minimises penalised errors per ``lang`` in the calibration set.

    All calibration labels are used, without sampling. A null ``lang`` forms its own group.
    """
    calibration_labels = get_valid_labels(labels, label_column).where(
        _is_calibration_row()
    )
    texts = docs.select("doc_id", "lang", "text").where(_is_calibration_row())
    scored = lookup_join(
        score_toxicity(texts, model).drop("text"), calibration_labels, "doc_id"
    )
    score_bucket = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    candidates = (
        scored.groupBy("lang", "label", score_bucket)
        .count()
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1))))
    )
    is_misclassified = (F.col("step") >= F.col("cut")) != (F.col("label") == 1)
    errors = candidates.groupBy(
        "lang", (F.col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(F.col("count") * is_misclassified.cast("long")).alias("errors"))
    cost = F.col("errors") + ERRORS_PER_SHIFT * F.abs(
        F.col("threshold") - DEFAULT_THRESHOLD
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(cost, "threshold"))
    return keep(
        errors.withColumn("place", rank).where("place = 1").select("lang", "threshold")
    )


def flag_toxic(docs: DataFrame, model: TextCnn, thresholds: DataFrame) -> DataFrame:
    """Add ``score``, the ``threshold`` for the document's ``lang``, and a ``rejected`` flag.

    Languages without a threshold use the default. Existing columns with these names are replaced.
    """
    scored = lookup_join(
        score_toxicity(docs.drop("threshold"), model), thresholds, "lang", "left"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return scored.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )


def _is_calibration_row() -> Column:
    return (
        F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(CALIBRATION_FOLDS))
        == 0
    )
