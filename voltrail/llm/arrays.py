"""NumPy helpers. Ragged lists are stored in one flat array, with list n at `values[bounds[n]:bounds[n + 1]]`."""

import numpy as np

# The two multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def distinct_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and bounds."""
    values = values.copy()
    for sublist in np.split(values, bounds[1:-1]):
        sublist.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


class HashIndex:
    """Lookup index over distinct 64-bit hash `keys`. A prefilter on the low bits cheaply rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        self._mask = 2 ** (len(keys).bit_length() + 4) - 1
        self._is_taken = np.zeros(self._mask + 1, bool)
        self._is_taken[keys & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching hashes, in ascending order, and the indices of the keys they match."""
        candidates = np.flatnonzero(self._is_taken[hashes & self._mask])
        slots = np.minimum(
            np.searchsorted(self._sorted, hashes[candidates]), len(self._sorted) - 1
        )
        is_match = self._sorted[slots] == hashes[candidates]
        return candidates[is_match], self._order[slots[is_match]]
