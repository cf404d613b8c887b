from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from voltrail.llm.fragments import group_shared_shingles
from voltrail.llm.jaccard import drop_near_duplicates, find_similar_documents


def make_numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


BASE, LINE = prose(150, "base"), prose(30, "line")
TEXTS = [
    *(make_near_duplicate(BASE, n % 6, n) for n in range(90)),
    *([BASE] * 40),
    *(f"{prose(n, n)} {LINE}" for n in range(60)),
    # A chain in which only adjacent texts meet the similarity threshold.
    *(make_numbered_words(10 * n, 10 * n + 104, "c") for n in range(25)),
    # Pairs with a Jaccard similarity of exactly 80%, and just below.
    *(make_numbered_words(0, n_words, "e") for n_words in (84, 104)),
    *(make_numbered_words(0, n_words, "f") for n_words in (84, 105)),
    # Pairs that share a prefix but fall below the threshold, with and without a third text that matches both.
    *(
        f"{make_numbered_words(0, 86, 'g')} {suffix}"
        for suffix in (
            make_numbered_words(0, 18, "h"),
            make_numbered_words(0, 18, "i"),
            "",
        )
    ),
    *(
        f"{make_numbered_words(0, 86, 'j')} {suffix}"
        for suffix in (make_numbered_words(0, 18, "k"), make_numbered_words(0, 18, "l"))
    ),
    *(
        "Few WORDS here",
        "few\twords\nhere ",
        "few words",
        "É é",
        "é é",
        "la " * 9,
        "la " * 50,
        "",
        "ONE",
    ),
    make_near_duplicate(LONG_TEXT, 2_000, "long"),
]
ROWS = [
    *((n * 37 % 509 - 200, text) for n, text in enumerate(TEXTS)),
    (None, BASE),
    *EDGE_CASE_ROWS,
]


def shingles(text, n_words):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + n_words])
        for n in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_components(rows, min_percent=80, n_words=5):
    sorted_rows = sorted(rows, key=lambda row: (row[1] or "").encode())
    shingle_sets = {
        doc_id: shingles(text, n_words)
        for doc_id, text in sorted_rows
        if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    degrees = Counter()
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    null_id_rows = [
        (None, len(shingles(text, n_words)), None, 0)
        for doc_id, text in rows
        if doc_id is None
    ]
    return [
        (doc_id, len(shingle_set), min(components[doc_id]), degrees[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    ] + null_id_rows


@pytest.mark.parametrize(
    "limits", [{}, {"max_holders": 20, "block_documents": 7}], ids=["plain", "split"]
)
def test_components_and_degrees_match_brute_force(spark, limits):
    assert_same_rows(
        find_similar_documents(documents(spark, ROWS), **limits),
        brute_force_components(ROWS),
    )


def test_keeps_one_unmodified_row_per_component_with_custom_threshold(spark):
    duplicate_ids = {
        doc_id
        for doc_id, _, component, _ in brute_force_components(ROWS, 55, 3)
        if doc_id != component
    }
    expected = [row for row in ROWS if row[0] not in duplicate_ids]
    assert_same_rows(
        drop_near_duplicates(documents(spark, ROWS), 55, 3),
        with_conflicting_columns(expected),
    )


def test_partial_overlaps_of_pair_are_summed_into_one_group(spark):
    texts = [
        prose(4_000, "pair"),
        make_near_duplicate(prose(4_000, "pair"), 50, 0),
        prose(99, "other"),
    ]
    _, shared_shingles = group_shared_shingles(documents(spark, enumerate(texts)), 5)
    overlap = len(shingles(texts[0], 5) & shingles(texts[1], 5))
    assert values(shared_shingles, "doc_id", "shares.size") == [
        (0, [overlap]),
        (1, [overlap]),
    ]


def test_large_duplicate_group_avoids_pairwise_comparison(spark):
    duplicates = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{make_numbered_words(0, 60)} serial' || id AS text"
    )
    assert values(find_similar_documents(duplicates).drop("doc_id").distinct()) == [
        (57, 0, 29_999)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        find_similar_documents(documents(spark, []), min_percent=0)
