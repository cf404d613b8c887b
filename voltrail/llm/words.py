"""Vectorized word tokenization and shingling for batches of texts, using byte offsets and 64-bit hashes."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from voltrail.llm.arrays import lengths_to_bounds, mix64, concat_ranges

SPACE = ord(" ")

# Words are hashed in 8-byte lanes. The n-th mask keeps the first n bytes of a lane.
_LANE_BYTES = 8
_LANE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)
_SPACE_LANE = np.uint64(int.from_bytes(b" " * _LANE_BYTES))


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
ASCII_SYMBOL_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts:
    """A batch of `texts`, normalized with `translation_table` and split into words.

    The words of text n have indices `bounds[n]` up to, but excluding, `bounds[n + 1]`. `data` holds the normalized
    texts with a space before and after each. `starts` and `ends` hold each word's byte offsets in `data`, and
    `text_starts` holds each text's start offset.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._texts = texts
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(translation_table),
            np.uint8,
        )
        in_word = self.data != SPACE
        self.starts, self.ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        self.text_starts = lengths_to_bounds([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        hashes = self._lane_hashes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > _LANE_BYTES)
        n_extra_lanes = (self.lengths[long_words] - 1) // _LANE_BYTES
        word_indices = np.repeat(long_words, n_extra_lanes)
        offsets = _LANE_BYTES * concat_ranges(1, n_extra_lanes)
        tail_hashes = self._lane_hashes(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_hashes + offsets).view(np.int64),
            lengths_to_bounds(n_extra_lanes)[:-1],
        )
        return hashes

    def spelled(self) -> pa.LargeBinaryArray:
        """Return the normalized bytes of each word."""
        buffers = map(
            pa.py_buffer,
            (lengths_to_bounds(self.lengths), self.data[self.data != SPACE]),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first `n_bytes` (at most 8) of each word. Stem hashes are distinct from whole-word hashes."""
        return (
            self._lane_hashes(self.starts, np.minimum(self.lengths, n_bytes)) + n_bytes
        )

    def shingles(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `n_words`-word shingles, in order, and per-text bounds.

        A text with at least one word but fewer than `n_words` yields a single shingle.
        """
        padded_bounds = lengths_to_bounds(self.counts + n_words - 1)
        padded = np.zeros(padded_bounds[-1], np.int64)
        padded[concat_ranges(padded_bounds[:-1], self.counts)] = self.hashes
        n_shingles = np.maximum(self.counts - n_words + 1, self.counts > 0)
        return rolling_hashes(padded, n_words)[
            concat_ranges(padded_bounds[:-1], n_shingles)
        ], lengths_to_bounds(n_shingles)

    def character_spans(
        self, text_index: int, word_starts: Sequence[int], word_ends: Sequence[int]
    ) -> list[list[int]]:
        """Convert half-open ranges of word indices to [start, end) character offsets in the original text."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._texts[text_index], np.uint8) >> 6 == 0b10
        )
        word_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        endpoints = [
            self.starts[word_slice][np.array(word_starts, int)],
            self.ends[word_slice][np.array(word_ends, int) - 1],
        ]
        byte_spans = np.stack(endpoints, axis=1) - self.text_starts[text_index]
        return (byte_spans - np.searchsorted(continuation_offsets, byte_spans)).tolist()

    def _lane_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        # Words contain no spaces, so XOR with spaces makes every word byte nonzero and distinct from masked bytes.
        return mix64(
            (lanes[starts] ^ _SPACE_LANE)
            & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        ).view(np.int64)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine the `window_size` hashes starting at each position into one hash, zero-padding past the end."""
    combined = np.zeros_like(hashes)
    for offset, multiplier in enumerate(
        mix64(np.arange(1, window_size + 1)).view(np.int64) | 1
    ):
        shifted = hashes[offset:]
        combined[: len(shifted)] += shifted * multiplier
    return mix64(combined).view(np.int64)
