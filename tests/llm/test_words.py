"""Compare vectorised word splitting, shingling and suffix arrays with pure Python reference implementations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from voltrail.llm.arrays import HashIndex, lengths_to_bounds, distinct_per_list
from voltrail.llm.suffix_arrays import build_suffix_array
from voltrail.llm.words import (
    ASCII_SYMBOL_TRANSLATION,
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
)

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
TEXT_PARTS = st.sampled_from(
    ["a", "A", "b", " ", "\n", "\0", "é", "É", ".", "abcdefgh", "😀"]
)
TEXTS = st.lists(st.lists(TEXT_PARTS, max_size=30).map("".join), min_size=1, max_size=6)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, n):
    hashes, bounds = TokenizedTexts(
        [text.encode() for text in texts], WHITESPACE_TRANSLATION
    ).shingles(n)
    words_per_text = [text.encode().lower().split() for text in texts]
    expected = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))]
        for words in words_per_text
    ]
    assert np.diff(bounds).tolist() == [len(shingles) for shingles in expected]
    pairs = set(zip(sum(expected, []), hashes.tolist()))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({shingle_hash for _, shingle_hash in pairs})
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_map_to_original_character_spans(texts):
    tokenized = TokenizedTexts(
        [text.encode() for text in texts], ASCII_SYMBOL_TRANSLATION
    )
    for i, text in enumerate(texts):
        spans = [
            list(match.span())
            for match in re.finditer(r"[A-Za-z0-9\x80-\U0010ffff]+", text)
        ]
        assert (
            tokenized.character_spans(i, range(len(spans)), range(1, len(spans) + 1))
            == spans
        )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(-3, 3)), min_size=1))
def test_deduplicates_each_list_independently(lists):
    values, bounds = distinct_per_list(
        np.array(sum(lists, []), np.int64),
        lengths_to_bounds([len(items) for items in lists]),
    )
    assert [items.tolist() for items in np.split(values, bounds[1:-1])] == [
        sorted(set(items)) for items in lists
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-999, 999), unique=True), st.lists(st.integers(-999, 999)))
def test_hash_index_matches_only_indexed_keys(keys, hashes):
    positions, key_indices = HashIndex(np.array(keys, np.int64)).find(
        np.array(hashes + keys, np.int64)
    )
    assert list(zip(positions, key_indices)) == [
        (i, keys.index(key)) for i, key in enumerate(hashes + keys) if key in keys
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffix_array_sorts_and_groups_by_prefix(tokens, depth):
    order, bounds = build_suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tokens[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert bounds[:-1].tolist() == [
        i for i, prefix in enumerate(prefixes) if i == 0 or prefix != prefixes[i - 1]
    ]
