"""Tests that results are unchanged when tasks fail midway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from tests.llm.corpora import documents, make_near_duplicate, prose
from tests.support import assert_same_rows, create_df, values
from voltrail.llm import batches
from voltrail.llm.decontamination import find_contamination
from voltrail.llm.exact_dedup import find_exact_duplicates
from voltrail.llm.jaccard import find_similar_documents
from voltrail.llm.packing import pack_best_fit, split_into_pieces
from voltrail.llm.token_files import read_token_files, write_token_files

ROWS = [
    (n, make_near_duplicate(prose(100 + n % 20, n % 20), n % 3, n)) for n in range(120)
]

JOBS = {
    "exact duplicates": lambda docs, vocabulary: find_exact_duplicates(docs),
    "near duplicates": lambda docs, vocabulary: find_similar_documents(docs),
    "contamination": lambda docs, vocabulary: find_contamination(
        docs, create_df(docs.sparkSession, "item_id bigint, text string", ROWS[:2])
    ),
    "packing": lambda docs, vocabulary: pack_best_fit(
        split_into_pieces(docs, vocabulary, 512), 512
    ),
}


def fail_first_task_attempts(monkeypatch):
    """Make each task that processes text in Python fail after its first batch, then succeed on retry."""
    original_slices = batches._slices

    def failing_slices(*args):
        yield from original_slices(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionAbortedError("this failure is made up for the test")

    monkeypatch.setattr(batches, "_slices", failing_slices)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_task_retries_do_not_change_results(spark, vocabulary, monkeypatch, job):
    expected = job(documents(spark, ROWS), vocabulary).collect()
    fail_first_task_attempts(monkeypatch)
    assert_same_rows(job(documents(spark, ROWS).coalesce(2), vocabulary), expected)


def test_ignores_orphan_files_from_failed_task_attempts(
    spark, vocabulary, plain_ids, monkeypatch, tmp_path
):
    fail_first_task_attempts(monkeypatch)
    manifest = write_token_files(
        documents(spark, ROWS), str(tmp_path), vocabulary, sequence_length=16
    )
    assert set(values(manifest, "file")) < {
        file.name for file in tmp_path.glob("*.arrow")
    }
    lengths = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "length(ids) div 4"
    )
    assert_same_rows(lengths, [(doc_id, len(plain_ids(text))) for doc_id, text in ROWS])
