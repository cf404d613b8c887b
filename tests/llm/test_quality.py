import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_near_duplicate, prose
from tests.support import create_df, values
from voltrail.llm.quality import (
    FILTER_BYTES,
    ByteNetwork,
    split_into_chunks,
    fit_quality,
    score_quality,
)
from voltrail.llm.training import sample_labelled_docs

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(n_words, seed):
    """Generate synthetic low-quality text."""
    return prose(n_words, seed).replace(" ", "$$$ ")


def test_chunks_cover_every_byte_window():
    texts = [
        np.random.default_rng(n).bytes(n)
        for n in (0, 1, 127, 128, 129, 253, 254, 1_000)
    ]
    chunks, bounds = split_into_chunks(texts)
    for text, text_chunks in zip(texts, np.split(chunks, bounds[1:-1])):
        windows = (text[start : start + FILTER_BYTES] for start in range(len(text)))
        assert len(text_chunks) and all(
            any(window in chunk.tobytes() for chunk in text_chunks)
            for window in windows
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(rng))
    )
    texts = [rng.bytes(n) for n in (50, 300, 700)]
    labels = np.array([1, 0, 1])

    def compute_loss(direction, step):
        scores = ByteNetwork(
            *(param + step * delta for param, delta in zip(network, direction))
        ).score(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for n, gradient in enumerate(network.gradients(*split_into_chunks(texts), labels)):
        direction = [
            rng.normal(size=param.shape) * (k == n) for k, param in enumerate(network)
        ]
        numerical_derivative = (
            compute_loss(direction, 1e-7) - compute_loss(direction, -1e-7)
        ) / 2e-7
        assert (gradient * direction[n]).sum() == pytest.approx(
            numerical_derivative, rel=1e-4
        )


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [
        *((n, prose(50, n)) for n in range(40)),
        *((n, make_near_duplicate(prose(900, 0), n % 2, 1)) for n in range(40, 80)),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    edge_case_labels = [(0, 0), (9_009, 0), (9_001, 0), (9_004, None), (None, 1)]
    labels = create_df(
        spark, LABELS_SCHEMA, [*((n, 1) for n in range(80)), *edge_case_labels]
    )
    sample = values(
        sample_labelled_docs(docs, labels, "quality", 1_000), "doc_id", "label"
    )
    assert [row for row in sample if not 40 <= row[0] < 80] == [
        *((n, 1) for n in range(40)),
        (9_001, 0),
        (9_009, 0),
    ]
    assert (
        len(sample) <= 44
        and 0 < sample_labelled_docs(docs, labels, "quality", 10).count() <= 10
    )


def test_scores_every_row_using_full_text(spark):
    docs = documents(
        spark,
        [*((n, (junk, prose)[n % 2](20 + n, n)) for n in range(80)), *EDGE_CASE_ROWS],
    )
    labels = create_df(
        spark, LABELS_SCHEMA, [*((n, n % 2) for n in range(80)), (9_001, 1), (9_006, 1)]
    )
    network = fit_quality(docs, labels, n_steps=60)
    junk_suffix_score, clean_score = network.score(
        [
            f"{prose(2_000, 0)} {make_suffix(20_000, 1)}".encode()
            for make_suffix in (junk, prose)
        ]
    )
    assert junk_suffix_score < 0.3 < 0.9 < clean_score

    scores = values(score_quality(docs, network))
    assert [doc_id for doc_id, _ in scores] == values(docs, "doc_id") and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9_001] == pytest.approx(dict(scores)[9_002])
    assert all(
        map(
            np.array_equal,
            network,
            fit_quality(docs.repartition(3), labels, n_steps=60),
        )
    )


def test_scores_default_to_one_half_without_labels(spark):
    network = fit_quality(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert network.score([b"", b"text"]).tolist() == [0.5, 0.5]
    assert score_quality(documents(spark, []), network).collect() == []
