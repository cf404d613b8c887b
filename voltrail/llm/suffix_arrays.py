"""Detection of phrases that recur across pages, using a suffix array of the pages' concatenated tokens."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from voltrail.llm.arrays import HashIndex, get_parent_indices, find_run_bounds
from voltrail.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts, rolling_hashes

# Block delimiter. Python treats it as whitespace, so it never occurs inside a block.
_BREAK_TOKEN = b"\x1e"


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start positions sorted by their first `depth` tokens, and the bounds of equal-prefix groups.

    Uses the prefix doubling algorithm of Manber and Myers (1993). It can stop at `depth` because any longer repeat
    is a chain of overlapping repeats of that length.
    """
    keys, sorted_depth = tokens, 1
    while True:
        suffix_array = np.argsort(keys)
        bounds = find_run_bounds(keys[suffix_array])
        if sorted_depth >= depth:
            return suffix_array, bounds
        ranks = np.empty(len(tokens), np.int64)
        ranks[suffix_array] = get_parent_indices(bounds) + 1
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * len(bounds)
        keys[:-step] += ranks[step:]
        sorted_depth += step


class TokenStream:
    """The concatenated words of `pages` (one block per line), with a break token before and after each block.

    A phrase is an n-gram of `phrase_tokens` tokens within a single page, identified by a 64-bit hash.
    """

    def __init__(self, pages: Sequence[bytes], phrase_tokens: int):
        self._words = TokenizedTexts(
            [
                (b"\n%b\n" % page).replace(b"\n", b" %b " % _BREAK_TOKEN)
                for page in pages
            ],
            WHITESPACE_TRANSLATION,
        )
        self._phrase_tokens = phrase_tokens
        self._n_pages, self._pages = len(pages), get_parent_indices(self._words.bounds)

    @cached_property
    def _is_phrase(self) -> np.ndarray:
        return (
            np.arange(len(self._pages)) + self._phrase_tokens
            <= self._words.bounds[self._pages + 1]
        )

    @cached_property
    def _phrases(self) -> np.ndarray:
        return rolling_hashes(self._words.hashes, self._phrase_tokens)

    def repeats(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrases that appear on at least `min_pages` pages, and their page counts."""
        suffix_array, bounds = build_suffix_array(
            self._words.hashes, self._phrase_tokens
        )
        group_ids = get_parent_indices(bounds)
        candidates = np.flatnonzero((np.diff(bounds) >= min_pages)[group_ids])
        candidates = candidates[self._is_phrase[suffix_array[candidates]]]
        run_bounds = find_run_bounds(group_ids[candidates])
        page_counts = self._count_pages(
            suffix_array[candidates],
            get_parent_indices(run_bounds),
            len(run_bounds) - 1,
        )
        is_repeated = page_counts >= min_pages
        return (
            self._phrases[suffix_array[candidates[run_bounds[:-1][is_repeated]]]],
            page_counts[is_repeated],
        )

    def count_pages(self, phrases: np.ndarray) -> np.ndarray:
        """Count the pages that contain each of `phrases`, which must be distinct."""
        return self._count_pages(*self._occurrences(phrases), len(phrases))

    def coverage(self, phrases: np.ndarray) -> list[np.ndarray]:
        """Return, for each block of each page, the fraction of its words covered by any of `phrases`."""
        starts, _ = self._occurrences(phrases)
        is_covered = np.zeros(len(self._pages), bool)
        is_covered[starts[:, None] + np.arange(self._phrase_tokens)] = True
        breaks = np.flatnonzero(self._words.data[self._words.starts] == _BREAK_TOKEN[0])
        is_covered[breaks] = False
        n_words = np.diff(breaks, append=len(is_covered)) - 1
        ratios = np.add.reduceat(is_covered, breaks, dtype=np.int64) / np.maximum(
            n_words, 1
        )
        # Drop each page's last entry, since no block follows its final break token.
        return [
            page_ratios[:-1]
            for page_ratios in np.split(
                ratios, np.searchsorted(breaks, self._words.bounds[1:-1])
            )
        ]

    def _occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, phrase_indices = HashIndex(phrases).find(self._phrases)
        return starts[self._is_phrase[starts]], phrase_indices[self._is_phrase[starts]]

    def _count_pages(
        self, starts: np.ndarray, phrase_indices: np.ndarray, n_phrases: int
    ) -> np.ndarray:
        pair_keys = np.sort(phrase_indices * self._n_pages + self._pages[starts])
        return np.bincount(
            pair_keys[find_run_bounds(pair_keys)[:-1]] // self._n_pages,
            minlength=n_phrases,
        )
