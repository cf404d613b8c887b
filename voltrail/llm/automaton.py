"""Aho-Corasick (1975) automaton over an alphabet of any size, stored in flat arrays at 16 bytes per state."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from voltrail.llm.arrays import lengths_to_bounds

# The input is split into lanes of this many symbols, and the scan is vectorized across lanes.
_LANE_LENGTH = 96


class PatternMatches(NamedTuple):
    """Matches from `firsts` (inclusive) to `ends` (exclusive) with their accepting states, sorted by end position."""

    firsts: np.ndarray
    ends: np.ndarray
    states: np.ndarray


class Automaton:
    """Multi-pattern matcher. Patterns are the non-empty slices of `symbols` given by `starts` and `lengths`.

    Symbol ids start at 1; in an input text, 0 represents any symbol that appears in no pattern. `accepting` holds
    each pattern's accepting state, which is shared by identical patterns.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._n_letters = np.int64(symbols.max(initial=0) + 1)
        # A state's id is the index of its incoming edge, encoded as `parent * n_letters + symbol`. Building the trie
        # level by level keeps the edges sorted. The root is 0, and each of its children has its symbol's id.
        levels = [np.arange(self._n_letters)]
        self.accepting = symbols[starts].astype(np.int32)
        for depth in range(1, lengths.max(initial=1)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = (
                self.accepting[active] * self._n_letters
                + symbols[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.accepting[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self._level_bounds = lengths_to_bounds(list(map(len, levels)))
        self._edges = np.concatenate(levels)
        levels.clear()

        # Failure links point to the longest proper suffix in the trie, output links to the longest accepted suffix.
        self._failures, self._outputs = np.zeros((2, len(self._edges)), np.int32)
        self._outputs[self.accepting] = self.accepting
        for level in (slice(*bounds) for bounds in pairwise(self._level_bounds[1:])):
            parents, last_symbols = np.divmod(self._edges[level], self._n_letters)
            self._failures[level] = self._step(self._failures[parents], last_symbols)
            self._outputs[level] = np.maximum(
                self._outputs[level], self._outputs[self._failures[level]]
            )

    def find(self, text: np.ndarray) -> PatternMatches:
        """Return all pattern matches in the symbol array `text`, including overlapping and nested ones."""
        states = self._outputs[self._run(text)]
        ends = np.arange(1, len(text) + 1)
        match_chunks = [np.empty((2, 0), np.int64)]
        while len(matched := np.flatnonzero(states)):
            match_chunks.append(np.stack([ends[matched], states[matched]]))
            states = self._outputs[self._failures[states[matched]]]
            ends = ends[matched]
        matches = np.concatenate(match_chunks, axis=1)
        ends, states = matches[:, np.argsort(matches[0], kind="stable")]
        return PatternMatches(
            ends - np.searchsorted(self._level_bounds, states, side="right"),
            ends,
            states,
        )

    def _run(self, text: np.ndarray) -> np.ndarray:
        """Return the state after each symbol. Lanes overlap enough for the longest pattern to cross a boundary."""
        overlap = len(self._level_bounds) - 2
        n_lanes = -(-len(text) // _LANE_LENGTH)
        padded = np.pad(text, (overlap, -len(text) % _LANE_LENGTH))
        states = np.zeros((overlap + _LANE_LENGTH + 1, n_lanes), np.int32)
        for step in range(overlap + _LANE_LENGTH):
            states[step + 1] = self._step(
                states[step], padded[step::_LANE_LENGTH][:n_lanes]
            )
        return states[overlap + 1 :].T.ravel()[: len(text)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state on its symbol, following failure links until an edge matches or the root is reached."""
        next_states = symbols.astype(np.int32)
        pending = np.flatnonzero((states > 0) & (symbols > 0))
        states = states[pending]
        while len(pending):
            edge_keys = states * self._n_letters + symbols[pending]
            edge_indices = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges.take(edge_indices, mode="clip") == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge]
            states = self._failures[states]
            is_unresolved = ~has_edge & (states > 0)
            pending = pending[is_unresolved]
            states = states[is_unresolved]
        return next_states
