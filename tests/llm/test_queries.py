"""Tests for the built-in corpus queries against the sample tables."""

import re
import zlib
from html import unescape
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.test_packing import count_valid_sequences
from tests.support import assert_same_rows, parametrize_queries, values
from voltrail.llm import queries


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.01"


def read_sorted_rows(data_dir, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def read_held_out_labels(data_dir, label_col):
    return {
        doc_id: label
        for doc_id, label in read_sorted_rows(data_dir, "labels", "doc_id", label_col)
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }


def compute_recall(labels, predictions, target_label):
    return np.mean(
        [
            predictions[doc_id] == target_label
            for doc_id, label in labels.items()
            if label == target_label
        ]
    )


@parametrize_queries(
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(str(sample / f"{table_name}.parquet")).create_view(
                table_name
            )
        expected = connection.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        result = query(spark, str(sample))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_detects_all_license_notices(spark, sample):
    notices = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "general public license",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    rows = read_sorted_rows(sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, [name for name, notice in notices.items() if notice in text.lower()])
        for doc_id, text in rows
    ]
    assert (
        values(queries.license_scan(spark, str(sample)), "doc_id", "licenses")
        == expected
    )


def test_main_text_matches_article_content(spark, sample):
    def extract_article(html):
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("<article>(.*)</article>", html, re.S)[1]
                )
            ).split()
        )

    pages = read_sorted_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert (
        values(
            queries.page_texts(spark, str(sample)), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_quality_recall_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = queries.quality_scores(spark, str(data_dir)).collect()
    labels = read_held_out_labels(data_dir, "quality")
    predictions = {row.doc_id: row.predicted for row in scores if row.held_out}
    assert min(compute_recall(labels, predictions, label) for label in (0, 1)) >= 0.97
    assert all(row.predicted == (row.score >= 0.3) for row in scores)


def test_toxicity_recall_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    predictions = dict(
        values(queries.toxicity_grades(spark, str(data_dir)), "doc_id", "toxic")
    )
    labels = read_held_out_labels(data_dir, "toxic")
    quality_labels = read_held_out_labels(data_dir, "quality")
    # Some low-quality documents are labelled toxic even though no toxic terms remain in their text.
    high_quality_subset = {
        doc_id: toxic for doc_id, toxic in labels.items() if quality_labels[doc_id]
    }
    assert (
        compute_recall(high_quality_subset, predictions, 1) >= 0.95
        and compute_recall(labels, predictions, 1) >= 0.9
    )
    assert compute_recall(labels, predictions, 0) >= 0.99


def test_stored_tokens_match_reference_tokenizer(spark, sample, plain_ids):
    encoded = {
        doc_id: plain_ids(text)
        for doc_id, text in read_sorted_rows(sample, "documents", "doc_id", "text")
    }
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert values(queries.stored_tokens(spark, str(sample))) == expected


def test_packing_uses_minimum_number_of_sequences(spark, sample, plain_ids):
    capacity = queries.SEQUENCE_TOKENS
    packed = queries.packed_pieces(spark, str(sample))
    encoded = {
        doc_id: plain_ids(text)
        for doc_id, text in read_sorted_rows(sample, "documents", "doc_id", "text")
    }
    pieces = [
        (doc_id, n, ids[n : n + capacity])
        for doc_id, ids in encoded.items()
        for n in range(0, len(ids), capacity)
    ]
    expected = [
        (doc_id, start // capacity, start, len(ids), checksum(ids))
        for doc_id, start, ids in pieces
    ]
    assert values(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    assert count_valid_sequences(packed, capacity) == -(
        -sum(map(len, encoded.values())) // capacity
    )
