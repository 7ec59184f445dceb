"""A fastText-style quality classifier using averaged subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of a shared embedding table. A document
is represented by the mean of its embeddings, which a softmax layer maps to class probabilities
(Joulin et al., "Bag of tricks for efficient text classification", 2017). Case and punctuation are
preserved because they are strong signals of text quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.frames import make_arrow_udf, sanitize_text
from tillstar.llm.ragged import RaggedArray, sizes_to_bounds, iter_text_slices
from tillstar.llm.training import TrainingSample, get_valid_labels, sigmoid
from tillstar.llm.words import GOLDEN_RATIO_64, WordSpans, mix64
from tillstar.operators.rows import with_column_computed_once

BUCKET_BITS = 20
DIMENSIONS = 8
CHARACTER_NGRAMS = (3, 4)

EPOCHS = 5
# Small samples are trained for extra epochs to reach about this many updates.
MIN_UPDATES = 10_000
OUTPUT_LEARNING_RATE = 0.05
# Averaging over thousands of embeddings gives each a small gradient, hence the higher rate.
EMBEDDING_LEARNING_RATE = 50.0


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` has label 1.

        Null text is scored as an empty string. Other columns pass through, and an existing
        ``score`` is replaced. Only one value per bucket is broadcast, 8 MB in total: the output
        layer is linear, so it can be applied to the embedding table before averaging.
        """
        spark = docs.sparkSession
        logits = self.embeddings @ self.output + self.bias
        margins_bc = spark.sparkContext.broadcast(
            (logits[:, 1] - logits[:, 0]).astype(np.float64)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        _score_texts(batch, margins_bc.value)
                        for batch in iter_text_slices(texts)
                    ]
                )
            )

        score_udf = make_arrow_udf(spark, score_batch, "double")
        return with_column_computed_once(docs, "score", score_udf(sanitize_text()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 6000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on up to ``max_documents`` labelled documents totalling at most ``max_bytes``.

    If there are no valid labels, the model scores every text 0.5.
    """
    sample = TrainingSample.draw(
        docs, get_valid_labels(labels, label_column), max_documents, max_bytes, seed
    )
    return _fit(sample, np.random.default_rng(seed))


def _fit(sample: TrainingSample, rng: np.random.Generator) -> QualityModel:
    """Minimize cross-entropy loss with stochastic gradient descent, one document per step."""
    bags = [
        bag
        for batch in iter_text_slices(sample.texts)
        for bag in _build_feature_bags(batch)
    ]
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)

    epochs = max(EPOCHS, MIN_UPDATES // max(len(bags), 100))
    doc_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for lr_scale, doc_idx in zip(np.linspace(1, 0, len(doc_order)).tolist(), doc_order):
        buckets, frequencies = bags[doc_idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        logits = doc_embedding @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[sample.labels[doc_idx]] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, lr_scale * EMBEDDING_LEARNING_RATE * (output @ error)
        )
        output -= lr_scale * OUTPUT_LEARNING_RATE * np.outer(doc_embedding, error)
        bias -= lr_scale * OUTPUT_LEARNING_RATE * error
    return QualityModel(embeddings, output, bias)


def _build_feature_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    bucket_counts = (
        np.unique(np.concatenate(groups), return_counts=True)
        for groups in zip(*_extract_features(texts))
    )
    return [
        (buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32))
        for buckets, counts in bucket_counts
    ]


def _score_texts(texts: pa.Array, margins: np.ndarray) -> np.ndarray:
    feature_groups = _extract_features(texts)
    totals = sum(
        group.with_values(margins[group.values]).reduce(np.add)
        for group in feature_groups
    )
    return sigmoid(totals / sum(group.sizes for group in feature_groups))


def _extract_features(texts: pa.Array) -> list[RaggedArray]:
    """Return each text's feature buckets, as one ragged array per feature type."""
    words = WordSpans.between_spaces(texts).hashes()
    next_words = np.roll(words.values, -1)
    next_words[words.bounds[1:][words.sizes > 0] - 1] = 0
    # All repeated-word bigrams hash to 0, so repetition is learned once rather than per word.
    bigrams = np.where(words.values == next_words, 0, mix64(words.values) + next_words)
    feature_groups = [words, words.with_values(bigrams), *_hash_character_ngrams(texts)]
    shift = 64 - BUCKET_BITS
    return [
        group.with_values((group.values * GOLDEN_RATIO_64 >> shift).view(np.int64))
        for group in feature_groups
    ]


def _hash_character_ngrams(texts: pa.Array) -> list[RaggedArray]:
    """For each n-gram size, hash the n-grams starting at each character and at a leading space."""
    max_size = max(CHARACTER_NGRAMS)
    prefixed_texts = [f" {text}" for text in texts.to_pylist()]
    bounds = sizes_to_bounds(list(map(len, prefixed_texts)))
    padding = " " * (max_size - 1)
    code_points = np.frombuffer(
        (padding.join(prefixed_texts) + padding).encode("utf-32-le"), "<u4"
    )
    num_positions = len(code_points) - len(padding)
    in_text = (
        RaggedArray(np.ones(bounds[-1], bool), bounds)
        .padded(len(padding))
        .values[:num_positions]
    )
    hashes = np.zeros(num_positions, np.uint64)
    ngrams = []
    for size in range(1, max_size + 1):
        hashes = (
            hashes + code_points[size - 1 : size - 1 + num_positions]
        ) * GOLDEN_RATIO_64
        if size in CHARACTER_NGRAMS:
            ngrams.append(RaggedArray(hashes[in_text], bounds))
    return ngrams
