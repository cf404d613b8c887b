"""Shared training utilities for the classifiers: bounded sampling of labelled texts, and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.llm.batches import apply_to_texts
from voltrail.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from voltrail.sources.scratch import materialize

_FAMILY_SHINGLE_WORDS = 5


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a materialized sample of at most `max_rows` rows of `doc_id`, `text` and `label`, selected by id hash.

    Rows with a null label or id are ignored, and an id with several labels gets the maximum. Exact and near
    duplicates, detected by minimum shingle hash, are deduplicated per label so that models don't overfit to them.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    # Keep the lowest hashes. Pre-filter on the hash so that few rows reach the final single-task limit.
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(doc_labels.count(), 1)
    sampled = F.broadcast(
        doc_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    minhash = apply_to_texts(docs.sparkSession, _min_shingle_hashes, "bigint").alias(
        "family"
    )
    examples = (
        docs.select("doc_id", "text").join(sampled, "doc_id").select("*", minhash)
    )
    deduplicated = examples.groupBy("family", "label").agg(
        F.expr("min(struct(doc_id, text)) AS first")
    )
    return materialize(
        deduplicated.groupBy("first.doc_id", "label").agg(
            F.max("first.text").alias("text")
        )
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the arrays in `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._n_steps)) + 1e-8
            parameter -= learning_rate * first_moment / (1 - 0.9**self._n_steps) / scale


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _min_shingle_hashes(texts: list[bytes]) -> list[int]:
    shingles, bounds = TokenizedTexts(texts, WHITESPACE_TRANSLATION).shingles(
        _FAMILY_SHINGLE_WORDS
    )
    return [
        hashes.min() if len(hashes) else 0
        for hashes in np.split(shingles, bounds[1:-1])
    ]
