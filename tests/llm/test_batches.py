"""Tests for the size of the Arrow batches sent to Python workers, using synthetic texts."""

import pyarrow as pa
import pytest

from tests.support import configured, values
from voltrail.llm import batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_TEXTS, TEXT_BYTES = 2_000, 10_000


def seen_by_column(docs):
    def measure_batch(texts):
        return [sum(map(len, texts))] + [0] * (len(texts) - 1)

    return docs.select(
        batches.apply_to_texts(docs.sparkSession, measure_batch, "bigint").alias(
            "n_bytes"
        )
    )


def seen_by_rows(docs):
    def measure_batches(slices):
        return (
            pa.record_batch({"n_bytes": [sum(map(len, texts))]}) for _, texts in slices
        )

    return batches.map_documents(docs, measure_batches, "n_bytes bigint")


@pytest.fixture(params=[seen_by_column, seen_by_rows])
def batch_sizes(spark, monkeypatch, request):
    """Provide a function that measures bytes per batch for one partition, with the session's batch size unset."""

    def get_batch_sizes(n_texts, text_bytes):
        docs = spark.range(0, n_texts, 1, 1).selectExpr(
            "id AS doc_id", f"lpad(id, {text_bytes}, 'x') AS text"
        )
        return [
            n_bytes for n_bytes in values(request.param(docs), "n_bytes") if n_bytes
        ]

    monkeypatch.setattr(batches, "_slices", lambda texts, *_: [slice(0, len(texts))])
    with configured(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield get_batch_sizes


def test_batches_are_under_4_mib_by_default(batch_sizes):
    sizes = batch_sizes(N_TEXTS, TEXT_BYTES)
    assert sum(sizes) == N_TEXTS * TEXT_BYTES and max(sizes) < 2**22


def test_text_exceeding_batch_size_is_not_split(batch_sizes):
    assert batch_sizes(2, 5_000_000) == [5_000_000, 5_000_000]


def test_respects_session_batch_size(spark, batch_sizes):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert batch_sizes(N_TEXTS, TEXT_BYTES) == [N_TEXTS * TEXT_BYTES]
