"""Grade toxicity severity with cumulative-link ordinal regression (McCullagh, 1980) on sparse text features.

A single weight vector maps term counts to a score, and ordered thresholds map the score to a grade:
P(grade > k) = sigmoid(score - thresholds[k]). Terms are words and their stems. Weights are non-negative, so
benign words cannot offset toxic ones. Only text length lowers the score, by a bounded amount, because longer
texts match more terms by chance. Scoring requires no shuffle.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.rows import double, to_aliased_columns
from voltrail.llm.arrays import HashIndex, distinct_per_list
from voltrail.llm.batches import apply_to_texts, list_array, struct_array
from voltrail.llm.training import Adam, sample_labelled_docs, sigmoid
from voltrail.llm.words import ASCII_SYMBOL_TRANSLATION, TokenizedTexts

_STEM_BYTES = range(4, 9)
_SHORT_TEXT_WORDS = 100
_N_STEPS = 500
_LEARNING_RATE = 0.2
# L1 and L2 regularization strengths, relative to the summed log loss.
_LASSO, _RIDGE = 0.3, 0.003
# A text with no matching terms scores at most 0, which must stay below every threshold regardless of class balance.
_MIN_THRESHOLD = 0.5

_PREDICTION_TYPE = (
    "struct<severity: double, grade: int, p_toxic: double, toxic: boolean>"
)


class Features(NamedTuple):
    """A sparse COO matrix with `n_texts` rows, storing the text index, term index and value of each entry."""

    n_texts: int
    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, self.values * weights[self.terms], self.n_texts)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: hashed `terms`, `weights` (text length first, then one per term) and ascending `thresholds`."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.terms)

    def exceedance(self, texts: list[bytes]) -> np.ndarray:
        """Return P(grade > k) for each text and each grade k except the highest."""
        return sigmoid(
            _extract_features(texts, self._index).scores(self.weights)[:, None]
            - self.thresholds
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    top_grades: int = 1,
    max_rows: int = 20_000,
    max_terms: int = 2_048,
) -> SeverityModel:
    """Fit a model that predicts the ordinal `label_col` of `labels` (0 is non-toxic) from text alone.

    Labels are often binary. If `top_grades` is above 1, the highest label is split into that many equal-sized
    grades by the term scores of an initial fit, and the model is refitted on those grades.

    Training uses at most `max_rows` untruncated texts (see `sample_labelled_docs`) and the `max_terms` terms most
    correlated with a high grade. If no label is above 0, the model classifies nothing as toxic.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows)
    terms = _select_predictive_terms(sample, max_terms)
    features, grades = _collect_features(sample, terms)
    weights, thresholds = fit_cumulative_link(features, grades, len(terms) + 1)
    if top_grades > 1 and grades.any():
        is_top_grade = grades == grades.max()
        term_scores = features.scores(np.concatenate([[0], weights[1:]]))
        bin_edges = np.unique(
            np.quantile(
                term_scores[is_top_grade], np.arange(1, top_grades) / top_grades
            )
        )
        grades = grades + is_top_grade * np.searchsorted(bin_edges, term_scores)
        weights, thresholds = fit_cumulative_link(features, grades, len(terms) + 1)
    zero_weight_indices = np.flatnonzero(weights[1:] == 0)
    return SeverityModel(
        np.delete(terms, zero_weight_indices),
        np.delete(weights, zero_weight_indices + 1),
        thresholds,
    )


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, min_probability: float = 0.5
) -> DataFrame:
    """Score each row, returning `doc_id`, `severity` (expected grade), `grade` (median), `p_toxic` and `toxic`.

    A text is toxic if `p_toxic`, the probability of a grade above 0, is at least `min_probability`. Null or empty
    texts have no terms and get grade 0. Duplicate rows and rows with a null id are preserved.
    """
    prediction = _predict_toxicity(docs.sparkSession, model, min_probability)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, min_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows of `docs` that `grade_toxicity` classifies as toxic."""
    return docs.filter(
        ~_predict_toxicity(docs.sparkSession, model, min_probability)["toxic"]
    )


def fit_cumulative_link(
    features: Features, grades: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds that minimize the regularized log loss on `grades`."""
    n_grades = grades.max(initial=0) + 1
    cum_probs = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (
        len(grades) + n_grades
    )
    weights = np.zeros(n_features)
    thresholds = np.log(cum_probs / (1 - cum_probs))
    optimizer = Adam([weights, thresholds])
    for step in range(_N_STEPS):
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.scores(weights)
        lower = sigmoid(cutpoints[grades] - scores)
        upper = sigmoid(cutpoints[grades + 1] - scores)
        # Gradients of -log(upper - lower), rearranged to avoid dividing by that difference.
        gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
        grad_lower = lower + gap_term
        grad_upper = upper - 1 - gap_term
        grad_thresholds = (
            np.bincount(grades, grad_upper, n_grades)[:-1]
            + np.bincount(grades, grad_lower, n_grades)[1:]
        )
        grad_weights = -np.bincount(
            features.terms,
            features.values * (grad_lower + grad_upper)[features.texts],
            n_features,
        )
        learning_rate = _LEARNING_RATE * (1 - step / _N_STEPS)
        optimizer.step(
            [grad_weights + _LASSO + 2 * _RIDGE * weights, grad_thresholds],
            learning_rate,
        )
        np.maximum(weights, 0, out=weights)
        spacing = 1e-3 * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
        thresholds += (_MIN_THRESHOLD - thresholds).max(initial=0)
    return weights, thresholds


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return term hashes (each word followed by its stems) and per-text bounds."""
    words = TokenizedTexts(texts, ASCII_SYMBOL_TRANSLATION)
    terms = np.stack([words.hashes, *map(words.stem_hashes, _STEM_BYTES)], axis=1)
    return terms.ravel(), words.bounds * terms.shape[1]


def _extract_features(texts: list[bytes], index: HashIndex) -> Features:
    """Build saturating term-frequency features (1 for a single occurrence). Feature 0 encodes text length."""
    hashes, bounds = _hash_terms(texts)
    positions, term_indices = index.find(hashes)
    packed_keys = (
        np.searchsorted(bounds, positions, side="right") - 1
    ) << 32 | term_indices + 1
    unique_keys, counts = np.unique(
        np.concatenate([np.arange(len(texts)) << 32, packed_keys]), return_counts=True
    )
    features = Features(
        len(texts), *np.divmod(unique_keys, 2**32), 2 * counts / (counts + 1)
    )
    n_words = np.diff(bounds) / (len(_STEM_BYTES) + 1)
    features.values[features.terms == 0] = -3 * n_words / (n_words + _SHORT_TEXT_WORDS)
    return features


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the terms whose presence correlates most strongly with `label >= k` for some grade k."""

    def extract_distinct_terms(texts: list[bytes]) -> pa.Array:
        return list_array(*distinct_per_list(*_hash_terms(texts)))

    grade_counts = dict(sample.groupBy("label").count().collect())
    n_texts = sum(grade_counts.values())
    base_rates = {
        grade: sum(n for other, n in grade_counts.items() if other >= grade) / n_texts
        for grade in grade_counts
    }
    residuals = (
        f"count_if(label >= {grade}) - count(*) * {double(rate)}"
        for grade, rate in base_rates.items()
    )
    strength = f"array_max(array({', '.join(['0d', *residuals])})) / sqrt(count(*) * ({n_texts} + 1 - count(*)))"

    term = F.explode(
        apply_to_texts(sample.sparkSession, extract_distinct_terms, "array<bigint>")
    ).alias("term")
    term_stats = (
        sample.select("label", term)
        .groupBy("term")
        .agg(*to_aliased_columns({"strength": strength, "n_texts": "count(*)"}))
    )
    ranked_terms = term_stats.filter("n_texts > 1 AND strength > 0").orderBy(
        F.desc("strength"), "term"
    )
    return np.array([row.term for row in ranked_terms.take(max_terms)], np.int64)


def _collect_features(
    sample: DataFrame, terms: np.ndarray
) -> tuple[Features, np.ndarray]:
    index = HashIndex(terms)

    def featurize_batch(texts: list[bytes]) -> pa.Array:
        features = _extract_features(texts, index)
        bounds = np.searchsorted(features.texts, np.arange(len(texts) + 1))
        return list_array(
            struct_array(term=features.terms, value=features.values), bounds
        )

    entries_col = apply_to_texts(
        sample.sparkSession, featurize_batch, "array<struct<term: int, value: double>>"
    )
    table = (
        sample.select("doc_id", "label", entries_col.alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )
    coo_arrays = (
        pc.list_parent_indices(table["entries"]),
        *pc.list_flatten(table["entries"]).flatten(),
    )
    return Features(table.num_rows, *(array.to_numpy() for array in coo_arrays)), table[
        "label"
    ].to_numpy().clip(0)


def _predict_toxicity(
    spark: SparkSession, model: SeverityModel, min_probability: float
) -> Column:
    def predict_batch(texts: list[bytes]) -> pa.Array:
        exceedance = model.exceedance(texts)
        p_toxic = exceedance.max(axis=1, initial=0)
        grades = (exceedance >= 0.5).sum(axis=1)
        return struct_array(
            severity=exceedance.sum(axis=1),
            grade=grades,
            p_toxic=p_toxic,
            toxic=p_toxic >= min_probability,
        )

    return apply_to_texts(spark, predict_batch, _PREDICTION_TYPE)
