from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from voltrail.llm import exact_dedup
from voltrail.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    cut_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)

(CHUNKS,) = cut_into_chunks([prose(3_000, "chunks").encode("ascii", "ignore")])
ROWS = [
    *((n, prose(900, n % 7)) for n in range(30)),
    *((n, "a text with many copies") for n in range(100, 400)),
    (500, LONG_TEXT),
    (501, LONG_TEXT + " "),
    (502, "ONE"),
    (503, b"".join(CHUNKS).decode()),
    (504, b"".join([CHUNKS[1], CHUNKS[0], *CHUNKS[2:]]).decode()),
    (9_500, "the first text of an id"),
    *EDGE_CASE_ROWS,
]


def brute_force_duplicates(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, sha256(
            (text or "").encode()
        ).hexdigest()


def test_duplicate_groups_match_brute_force(spark):
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS)), brute_force_duplicates(ROWS)
    )


@pytest.mark.parametrize("most_listed", [10_000, 1])
def test_handles_chunk_fingerprint_collisions(spark, monkeypatch, most_listed):
    monkeypatch.setattr(exact_dedup, "_MAX_LISTED_FINGERPRINTS", most_listed)
    result = find_exact_duplicates(
        documents(spark, ROWS), fingerprint=lambda chunk: F.xxhash64(chunk) % 2
    )
    assert_same_rows(result, brute_force_duplicates(ROWS))


def test_keeps_one_unmodified_row_per_text(spark):
    expected = {
        row
        for row, (*_, is_kept, _) in zip(ROWS, brute_force_duplicates(ROWS))
        if is_kept
    }
    assert_same_rows(
        drop_exact_duplicates(documents(spark, ROWS)),
        with_conflicting_columns(expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_chunks_are_size_bounded_and_independent_of_other_texts():
    texts = [b"", LONG_TEXT.encode(), b"x" * 70_000, b"short"]
    for text, chunks in zip(texts, cut_into_chunks(texts)):
        assert b"".join(chunks) == text and [chunks] == cut_into_chunks([text])
        assert all(
            MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES for chunk in chunks[:-1]
        )


def test_insertion_changes_only_nearby_chunks():
    before, after = cut_into_chunks(
        [LONG_TEXT.encode(), f"new words {LONG_TEXT}".encode()]
    )
    assert len(before) > 300 and len(set(after) - set(before)) <= 2
