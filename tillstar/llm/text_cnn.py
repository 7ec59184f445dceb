"""A small convolutional text classifier over hashed words, trained in numpy.

Filters of several widths are convolved with a text's word embeddings, max-pooled, and fed to a
logistic output layer (Kim, "Convolutional neural networks for sentence classification", 2014).
Max pooling does not dilute a signal as length grows, so one informative word contributes as much
to a long document as to a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstar.llm.ragged import RaggedArray, sizes_to_bounds, iter_text_slices
from tillstar.llm.training import TrainingSample, sigmoid
from tillstar.llm.words import WordSpans, mix64

BUCKET_BITS = 20
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Prefix lengths in bytes; None is the whole word. A word's embedding is the sum of its stems'.
# Stems generalise to unseen forms, and a single hash collision cannot make two words identical.
STEMS = (4, 5, None, None)

EPOCHS = 3
MIN_UPDATES = 300
BATCH_DOCUMENTS = 32
DENSE_RATE = 0.02
EMBEDDING_RATE = 0.05

_SPAN = max(WIDTHS)
_WORDS_PER_STEP = 1 << 14
# Mask by window position and filter: true where the position is within the filter's width.
_REACH = np.arange(_SPAN)[:, None, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]


@dataclass(frozen=True)
class TextCnn:
    """A binary text classifier. ``filters`` has shape (window position, filter, dimension)."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 per full text. Texts with no words use only the bias."""
        pooled = np.concatenate(
            [self._pool(_hash_to_buckets(chunk)) for chunk in iter_text_slices(texts)]
        )
        return sigmoid((pooled * self.output).sum(axis=1) + self.bias)

    def __reduce__(self) -> tuple:
        """Pickle the embeddings sparsely, as training sets only a small fraction of the rows."""
        used = np.flatnonzero(self.embeddings.any(axis=1))
        dense = (self.filters, self.filter_bias, self.output, self.bias)
        return _from_sparse_embeddings, (used, self.embeddings[used], *dense)

    def _vectors(self, buckets: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in buckets.T)

    def _responses(self, words: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and convolution outputs for each bounded-size chunk of words."""
        remaining = _count_remaining_words(words)
        for start in range(0, len(remaining), _WORDS_PER_STEP):
            chunk_remaining = remaining[start : start + _WORDS_PER_STEP, None]
            vectors = self._vectors(
                words.values[start : start + _WORDS_PER_STEP + _SPAN]
            )
            vectors = np.pad(vectors, ((0, _SPAN), (0, 0)))
            windows = [
                vectors[i : i + len(chunk_remaining)] * (i < chunk_remaining)
                for i in range(_SPAN)
            ]
            yield start, np.hstack(self.filters) @ np.hstack(windows).T

    def _pool(
        self, words: RaggedArray, max_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Max-pool ReLU activations per text and filter, writing positions to ``max_indices``."""
        pooled = np.zeros((len(words), len(self.output)), np.float32)
        for start, responses in self._responses(words):
            bounds = np.clip(words.bounds - start, 0, responses.shape[1])
            for row_id in np.flatnonzero(np.diff(bounds)):
                row_responses = responses[:, bounds[row_id] : bounds[row_id + 1]]
                maxima = row_responses.max(axis=1) + self.filter_bias
                if max_indices is not None:
                    positions = start + bounds[row_id] + row_responses.argmax(axis=1)
                    np.copyto(
                        max_indices[row_id], positions, where=maxima > pooled[row_id]
                    )
                np.maximum(pooled[row_id], maxima, out=pooled[row_id])
        return pooled

    @classmethod
    def fit(cls, sample: TrainingSample, rng: np.random.Generator) -> TextCnn:
        """Minimise cross-entropy, using RMSProp for the dense layers and SGD for the embeddings."""
        words = _hash_to_buckets_chunked(sample.texts)
        model = cls._starting_point(words, sample.labels, rng)

        epochs = max(EPOCHS, MIN_UPDATES * BATCH_DOCUMENTS // max(len(words), 1))
        indices = np.concatenate([rng.permutation(len(words)) for _ in range(epochs)])
        dense = (model.filters, model.filter_bias, model.output, model.bias)
        mean_squares = [np.full_like(weights, 1e-2) for weights in dense]
        for start in range(0, len(indices), BATCH_DOCUMENTS):
            batch = indices[start : start + BATCH_DOCUMENTS]
            lr_scale = 1 - start / len(indices)
            gradients = model._backward(
                words.take(batch), sample.labels[batch], lr_scale
            )
            for weights, mean_square, gradient in zip(dense, mean_squares, gradients):
                mean_square += 0.05 * (gradient**2 - mean_square)
                weights -= (
                    lr_scale * DENSE_RATE * gradient / (np.sqrt(mean_square) + 1e-3)
                )
        return model

    @classmethod
    def _starting_point(
        cls, words: RaggedArray, labels: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialise the model with embeddings that encode each bucket's association with label 1.

        Max pooling propagates the gradient to one window per filter. With random initialisation,
        that is rarely the informative window of a long text, and the network would overfit.
        """
        doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
        for buckets, label in zip(words, labels):
            doc_counts[label, buckets] += 1
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        lower_bound = _wilson_lower_bound(doc_counts[1], doc_counts.sum(axis=0))
        embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
        embeddings[:, 0] = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)

        n_filters = len(WIDTHS) * FILTERS_PER_WIDTH
        filters = (
            rng.normal(0, 0.1, (_SPAN, n_filters, DIMENSIONS)).astype(np.float32)
            * _REACH
        )
        filters[0, :, 0] = 1
        filter_bias = rng.uniform(-1.5, 0, n_filters).astype(np.float32)
        bias = np.float32([np.log(base_rate / (1 - base_rate))])
        return cls(
            embeddings, filters, filter_bias, np.full(n_filters, 0.1, np.float32), bias
        )

    def _backward(
        self, words: RaggedArray, labels: np.ndarray, pace: float
    ) -> tuple[np.ndarray, ...]:
        """Update the embeddings of the max-pooled windows and return the dense layers' gradients.

        ``pace`` scales the embedding learning rate.
        """
        max_indices = np.zeros((len(words), len(self.output)), np.int64)
        pooled = self._pool(words, max_indices)
        errors = (sigmoid(pooled @ self.output + self.bias) - labels) / len(labels)
        response_grads = np.outer(errors, self.output) * (pooled > 0)

        remaining = _count_remaining_words(words)
        filter_grads = np.zeros_like(self.filters)
        row_ids, filter_ids = np.nonzero(response_grads)
        for offset in range(_SPAN):
            in_bounds = offset < remaining[max_indices[row_ids, filter_ids]]
            row_ids = row_ids[in_bounds]
            filter_ids = filter_ids[in_bounds]
            buckets = words.values[max_indices[row_ids, filter_ids] + offset]
            grad = response_grads[row_ids, filter_ids, None].astype(np.float32)
            np.add.at(filter_grads[offset], filter_ids, grad * self._vectors(buckets))
            step = pace * EMBEDDING_RATE * grad * self.filters[offset, filter_ids]
            np.subtract.at(self.embeddings, buckets, step[:, None])
        return (
            filter_grads,
            response_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        )


def _from_sparse_embeddings(
    used: np.ndarray, rows: np.ndarray, *dense: np.ndarray
) -> TextCnn:
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    embeddings[used] = rows
    return TextCnn(embeddings, *dense)


def _hash_to_buckets(texts: pa.Array) -> RaggedArray:
    """Hash each word of each text to one embedding table index per stem."""
    words = WordSpans.terms(texts)
    hashes = {stem: words.hashes(stem).values for stem in set(STEMS)}
    columns = [mix64(hashes[stem] + np.uint64(salt)) for salt, stem in enumerate(STEMS)]
    return words.starts.with_values(
        (np.stack(columns, 1) >> (64 - BUCKET_BITS)).astype(np.int32)
    )


def _hash_to_buckets_chunked(texts: pa.Array) -> RaggedArray:
    """Apply ``_hash_to_buckets`` in chunks, writing into one preallocated table.

    The unused end of the table is never written, so it takes no physical memory.
    """
    table = np.empty((texts.nbytes // 2 + len(texts), len(STEMS)), np.int32)
    sizes, offset = [], 0
    for chunk in map(_hash_to_buckets, iter_text_slices(texts)):
        table[offset : offset + len(chunk.values)] = chunk.values
        offset += len(chunk.values)
        sizes.append(chunk.sizes)
    return RaggedArray(table[:offset], sizes_to_bounds(np.concatenate(sizes)))


def _count_remaining_words(words: RaggedArray) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return np.repeat(words.bounds[1:], words.sizes) - np.arange(len(words.values))


def _wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z: float = 3.0
) -> np.ndarray:
    margin = z * np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + z * z / 4
    )
    return (successes + z * z / 2 - margin) / (trials + z * z)
