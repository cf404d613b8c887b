"""A byte-level quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. Convolution filters are applied to each chunk's bytes and max-pooled, and
a hidden layer turns the result into a chunk embedding. Mean and max pooling over the embeddings feeds the output
probability. The network is trained in a single process on a bounded sample, and scores texts without a shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from voltrail.llm.arrays import lengths_to_bounds, get_parent_indices, concat_ranges
from voltrail.llm.batches import apply_to_texts
from voltrail.llm.training import Adam, sample_labelled_docs, sigmoid

CHUNK_BYTES = 128
FILTER_BYTES = 4
N_FILTERS = 32
N_HIDDEN = 32

# Chunks overlap so that every filter window is fully contained in one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_CHUNKS_PER_BATCH = 1_024

_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT_AND_STEP = 4
_LEARNING_RATE = 0.01


class ByteNetwork(NamedTuple):
    """The network weights. `filters[k, byte]` holds each filter's weight for that byte at position k of its window."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Return a randomly initialised network that scores every text 0.5."""
        filters = rng.normal(0, 0.1, (FILTER_BYTES, 256, N_FILTERS))
        hidden = rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN))
        weights = (
            filters,
            hidden - hidden.mean(axis=0),
            np.full(N_HIDDEN, 0.1),
            np.zeros((2, N_HIDDEN)),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, bounds = split_into_chunks(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        embeddings = self._describe(
            np.concatenate([self._pool(batch) for batch in batches])
        )
        return sigmoid(self._logits(_mean_max_pool(embeddings, bounds)))

    def gradients(
        self, chunks: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean log loss for a batch of chunked texts."""
        activations = sum(
            self.filters[k].take(chunks.T[k : k + _STRIDE], axis=0)
            for k in range(FILTER_BYTES)
        )
        pooled = activations.max(axis=0)
        max_positions = (activations == pooled).argmax(axis=0)
        embeddings = self._describe(pooled)
        features = _mean_max_pool(embeddings, bounds)
        text_indices = get_parent_indices(bounds)
        grad_logits = (sigmoid(self._logits(features)) - labels) / len(labels)

        is_max = embeddings == features[1, text_indices]
        max_pool_weights = (
            is_max / np.add.reduceat(is_max, bounds[:-1], dtype=int)[text_indices]
        )
        weights = (
            self.output[0] / np.diff(bounds)[text_indices, None]
            + self.output[1] * max_pool_weights
        )
        grad_hidden = grad_logits[text_indices, None] * weights * (embeddings > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros(self.filters.shape)
        for k in range(FILTER_BYTES):
            np.add.at(
                grad_filters[k],
                (
                    np.take_along_axis(chunks, max_positions + k, axis=1),
                    np.arange(N_FILTERS),
                ),
                grad_pooled,
            )
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ features,
            grad_logits.sum()[None],
        )

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        """Max-pool each filter over each chunk, one position at a time to keep the working set in the CPU cache."""
        columns = chunks.T.astype(np.intp, order="C")
        pooled = np.full((len(chunks), N_FILTERS), -np.inf, self.filters.dtype)
        for position in range(_STRIDE):
            activation = self.filters[0].take(columns[position], axis=0)
            for k in range(1, FILTER_BYTES):
                activation += self.filters[k].take(columns[position + k], axis=0)
            np.maximum(pooled, activation, out=pooled)
        return pooled

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0)

    def _logits(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("sth,sh->t", features, self.output) + self.output_bias


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 8_000,
    max_chunks_per_row: int = 24,
    n_steps: int = 1_200,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict the 0/1 column `label_col` of `labels` from the text alone.

    Training uses at most `max_rows` texts and at most `max_chunks_per_row` evenly spaced chunks of each, or 25 MB
    with the defaults. See `sample_labelled_docs` for how null and duplicate labels are handled. If there are no
    labels, the network is returned untrained. The result is deterministic and independent of the partitioning.
    """

    def sample_chunks(texts: list[bytes]) -> list[bytes]:
        chunks, bounds = split_into_chunks(texts)
        chunks_per_text = np.split(chunks, bounds[1:-1])
        return [
            text_chunks[:: -(-len(text_chunks) // max_chunks_per_row)].tobytes()
            for text_chunks in chunks_per_text
        ]

    chunks = apply_to_texts(docs.sparkSession, sample_chunks, "binary").alias("chunks")
    sample_df = sample_labelled_docs(docs, labels, label_col, max_rows).select(
        "doc_id", "label", chunks
    )
    sample = sample_df.toArrow().sort_by("doc_id")
    examples = [
        np.frombuffer(buffer, np.uint8).reshape(-1, CHUNK_BYTES)
        for buffer in sample["chunks"].to_pylist()
    ]
    return _train(examples, sample["label"].to_numpy() > 0, n_steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for the full text of each row of `docs`.

    A null text is scored as an empty text, which is a single chunk of padding. Duplicate rows and rows with a null
    id each produce an output row.
    """
    return docs.select(
        "doc_id",
        apply_to_texts(docs.sparkSession, network.score, "double").alias("score"),
    )


def split_into_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows of bytes, and their bounds per text. A text's last chunk is aligned to its end."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    offsets = lengths_to_bounds([len(text) for text in padded])
    n_chunks = -((CHUNK_BYTES - np.diff(offsets)) // _STRIDE) + 1
    bounds = lengths_to_bounds(n_chunks)
    text_indices = get_parent_indices(bounds)
    starts = np.minimum(
        offsets[text_indices] + _STRIDE * concat_ranges(0, n_chunks),
        offsets[text_indices + 1] - CHUNK_BYTES,
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
    )
    return windows[starts], bounds


def _mean_max_pool(embeddings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the mean and maximum of each text's chunk embeddings."""
    means = np.add.reduceat(embeddings, bounds[:-1]) / np.diff(bounds)[:, None]
    return np.stack([means, np.maximum.reduceat(embeddings, bounds[:-1])])


def _train(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_steps: int, seed: int
) -> ByteNetwork:
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    optimiser = Adam(network)
    for step in range(n_steps if examples else 0):
        indices = rng.integers(len(examples), size=_TEXTS_PER_STEP)
        batch = [
            examples[i][rng.permutation(len(examples[i]))[:_CHUNKS_PER_TEXT_AND_STEP]]
            for i in indices
        ]
        gradients = network.gradients(
            np.concatenate(batch),
            lengths_to_bounds([len(chunks) for chunks in batch]),
            labels[indices],
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / n_steps))
    return network
