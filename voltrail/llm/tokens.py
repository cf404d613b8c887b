"""Token encoding with the `tokenizers` library, using a per-worker word cache to avoid re-encoding recent words."""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from voltrail.llm.arrays import lengths_to_bounds, mix64, concat_ranges

ID_TYPE = np.dtype("<u4")

# A word's cache key is its zero-padded bytes followed by its length. Each key maps to a single hash table slot.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.int64)
# The hash table takes 64 MB. The cache is cleared once the cached token ids exceed another 64 MB.
_N_SLOTS = 2**21
_MAX_REMEMBERED_BYTES = 2**26
# Code points from U+0300 onwards may combine with the preceding character.
_FIRST_ACCENT = 0x300
_SEPARATOR = " \x01 "

# Config of a lowercasing tokenizer with an end-of-word suffix. With this config, no token spans whitespace
# or a letter-to-symbol boundary.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_SPECIAL_TOKENS = {"<|startoftext|>", "<|endoftext|>"}

_OTHER, _BLANK, _LETTER, _SYMBOL = range(4)
# "|" is not treated as a symbol because it follows a letter inside the special tokens.
_KINDS = {
    **dict.fromkeys(string.whitespace, _BLANK),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(string.punctuation.replace("|", ""), _SYMBOL),
}
_KIND_OF_BYTE = bytes(_KINDS.get(chr(byte), _OTHER) for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, which is serialized with each task, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], file).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    @property
    def largest_id(self) -> int:
        return max(_encoder(self.definition).largest_id, self.end_id)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text bounds. Texts are not truncated, and only `end_id` is appended to each."""
        ids, bounds = _encoder(self.definition).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _TextEncoder:
    """Encoder that passes whole texts to the library. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text.decode(errors="replace")) for text in texts]
        return np.concatenate(encoded), lengths_to_bounds([len(ids) for ids in encoded])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


class _WordEncoder(_TextEncoder):
    """Caching encoder that returns the same ids much faster. Requires a tokenizer that encodes words independently."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        self._separator = self._ids(_SEPARATOR)
        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        self._spellings = _find_passthrough_letters(tokenizer)
        self._is_plain = np.isin(
            np.arange(_FIRST_ACCENT + 1), [ord(" "), *self._spellings]
        )
        self._forget()

    def _forget(self) -> None:
        self._remembered = bytearray()
        self._keys = np.zeros((_N_SLOTS, _KEY_MASKS.shape[1]), np.int64)
        # The (offset, length) of each slot's token ids in the cache buffer.
        self._places = np.zeros((_N_SLOTS, 2), np.int32)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._remembered) > _MAX_REMEMBERED_BYTES:
            self._forget()
        words = _PreTokenizedTexts(texts)
        slots = (
            mix64(words.keys[:, 0] + 3 * words.keys[:, 1] + 5 * words.keys[:, 2]).view(
                np.int64
            )
            & _N_SLOTS - 1
        )
        spans = self._places.take(slots, axis=0)
        key_diffs = self._keys.take(slots, axis=0) ^ words.keys
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])

        # When cache misses collide on a slot, the first word gets the slot. Its duplicates are not re-encoded.
        _, first_indices, slot_groups = np.unique(
            slots[misses], return_index=True, return_inverse=True
        )
        first_in_slot = misses[first_indices][slot_groups]
        is_duplicate = words.fits_key[misses] & (
            words.keys[first_in_slot] == words.keys[misses]
        ).all(axis=1)
        to_encode, inverse = np.unique(
            np.where(is_duplicate, first_in_slot, misses), return_inverse=True
        )
        spans[misses] = self._learn(words.spelled(to_encode))[inverse]
        to_cache = misses[first_indices][words.fits_key[misses[first_indices]]]
        self._keys[slots[to_cache]], self._places[slots[to_cache]] = (
            words.keys[to_cache],
            spans[to_cache],
        )
        return (
            np.frombuffer(self._remembered, ID_TYPE)[concat_ranges(*spans.T)],
            lengths_to_bounds(spans[:, 1])[words.bounds],
        )

    def _learn(self, words: str) -> np.ndarray:
        """Encode space-terminated `words`, append their ids to the cache buffer, and return (offset, length) spans."""
        code_points = np.frombuffer(words.encode("utf-32-le"), "<u4")
        word_bounds = np.flatnonzero(np.concatenate([[True], code_points == ord(" ")]))
        is_passthrough = np.logical_and.reduceat(
            self._is_plain[code_points.clip(max=_FIRST_ACCENT)], word_bounds[:-1]
        )
        spans = np.empty((len(is_passthrough), 2), np.int32)
        for mask, encode in (
            (is_passthrough, self._encode_plain),
            (~is_passthrough, self._encode_any),
        ):
            selected_words = (
                code_points[np.repeat(mask, np.diff(word_bounds))]
                .tobytes()
                .decode("utf-32-le")
            )
            ids, bounds = encode(selected_words)
            if len(bounds) != mask.sum() + 1:
                ids, bounds = super().encode(selected_words.encode().split())
            spans[mask] = np.stack(
                [len(self._remembered) // ids.itemsize + bounds[:-1], np.diff(bounds)],
                axis=1,
            )
            self._remembered += ids.tobytes()
        return spans

    def _encode_plain(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of passthrough letters directly with the model. Each word has one end-of-word token."""
        ids = np.array(
            self._model_alone.encode_batch_fast([words.translate(self._spellings)])[
                0
            ].ids,
            ID_TYPE,
        )
        return ids, np.flatnonzero(np.concatenate([[True], self._ends_word[ids]]))

    def _encode_any(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode arbitrary words, delimited by a separator. A word containing the separator yields extra bounds."""
        ids = self._ids(f" {words}".replace(" ", _SEPARATOR))
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        return np.delete(ids, separator_indices), separator_indices - np.arange(
            len(separator_indices)
        )


def _find_passthrough_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the code point of each letter that the tokenizer neither normalizes nor splits on to its byte-level form."""
    letters = [
        chr(code_point)
        for code_point in range(_FIRST_ACCENT)
        if chr(code_point).isalpha()
    ]
    unchanged = [
        letter
        for letter in letters
        if tokenizer.normalizer.normalize_str(letter) == letter
    ]
    return {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in unchanged
    }


class _PreTokenizedTexts:
    """Texts split on ASCII whitespace and letter-to-symbol boundaries. `bounds` delimits each text's words."""

    def __init__(self, texts: list[bytes]):
        joined = bytearray(b" ").join([b"", *texts, b" " * _KEY_BYTES])
        self._data = data = np.frombuffer(joined, np.uint8)
        kinds = np.frombuffer(joined.translate(_KIND_OF_BYTE), np.uint8)
        in_word = kinds != _BLANK
        is_boundary = (kinds[:-1] == _LETTER) & (kinds[1:] == _SYMBOL)
        self._starts = starts = (
            np.flatnonzero(is_boundary | (in_word[1:] > in_word[:-1])) + 1
        )
        self._ends = np.flatnonzero(is_boundary | (in_word[1:] < in_word[:-1])) + 1
        self.bounds = np.searchsorted(
            starts, lengths_to_bounds([len(text) + 1 for text in texts]) + 1
        )

        # Lowercase initial capitals as the tokenizer would, unless an accent may follow that must be composed first.
        first_bytes = data[starts]
        capital_offsets = starts[(first_bytes >= ord("A")) & (first_bytes <= ord("Z"))]
        data[capital_offsets[data[capital_offsets + 1] < 128]] += ord("a") - ord("A")

        lengths = np.minimum(self._ends - starts, _KEY_BYTES)
        windows = np.ndarray(
            len(data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", data, strides=(1,)
        )
        self.keys = windows[starts].view(np.int64).reshape(
            -1, _KEY_MASKS.shape[1]
        ) & _KEY_MASKS.take(lengths, axis=0)
        self.keys.view(np.uint8)[:, -1], self.fits_key = lengths, lengths < _KEY_BYTES

    def spelled(self, indices: np.ndarray) -> str:
        """Return the words at `indices` as one string, each followed by a space."""
        lengths = self._ends[indices] - self._starts[indices] + 1
        word_bytes = self._data[concat_ranges(self._starts[indices], lengths)]
        word_bytes[np.cumsum(lengths) - 1] = ord(" ")
        return word_bytes.tobytes().decode(errors="replace")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _TextEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    supports_word_cache = (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS}
        and {token["content"] for token in config["added_tokens"]}
        <= _WORD_SPECIAL_TOKENS
        and not any(token["single_word"] for token in config["added_tokens"])
        and config["model"].get("end_of_word_suffix")
        and not config["model"].get("dropout")
    )
    return _WordEncoder(tokenizer) if supports_word_cache else _TextEncoder(tokenizer)
