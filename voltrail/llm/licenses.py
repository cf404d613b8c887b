"""License detection: MinHash LSH over text windows finds candidate templates, and exact containment verifies them.

Each template is matched against sliding windows that are two strides long and overlap by half. The stride is at
least the maximum passage length, so some window always contains the whole passage. This gives a lower bound on that
window's Jaccard similarity to the template, and the number of bands is derived from this bound and the accepted
false negative rate. No shuffle is required.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from voltrail.llm.arrays import mix64
from voltrail.llm.batches import apply_to_texts
from voltrail.llm.license_templates import TEMPLATES
from voltrail.llm.words import ASCII_SYMBOL_TRANSLATION, TokenizedTexts

_MIN_STRIDE = 8
# A passage may be longer than its template by this factor, to allow for inserted names and years.
_PASSAGE_LENGTH_FACTOR = 1.25

_MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: bigint, end: bigint>>"
)


def compute_min_bands(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the minimum band count with a false negative rate of at most `miss_probability` at Jaccard `similarity`."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )


class _Passage(NamedTuple):
    """A span of a text, from shingle `first` to `last` inclusive, that contains `n_found` of a template's shingles."""

    containment: float
    n_found: int
    first: int
    last: int
    license: str


class _Template:
    def __init__(self, license: str, shingles: np.ndarray, min_containment: float):
        self.license = license
        self.shingles = np.unique(shingles)
        self.n_needed = math.ceil(round(min_containment * len(self.shingles), 9))
        self.reach = int(_PASSAGE_LENGTH_FACTOR * len(shingles))
        self.stride = max(_MIN_STRIDE, 2 ** (self.reach - 1).bit_length())
        self.least_similarity = self.n_needed / (
            2 * self.stride + len(self.shingles) - self.n_needed
        )

    def best_passage(self, shingles: np.ndarray) -> _Passage | None:
        """Return the first highest-containment span of at most `reach` shingles, or None if below the threshold."""
        positions = np.flatnonzero(np.isin(shingles, self.shingles))
        hits = list(zip(positions.tolist(), shingles[positions].tolist()))
        window_counts = Counter()
        left = 0
        best = None
        for position, shingle in hits:
            window_counts[shingle] += 1
            while (
                position - hits[left][0] >= self.reach
                or window_counts[hits[left][1]] > 1
            ):
                window_counts -= {hits[left][1]: 1}
                left += 1
            if len(window_counts) >= (best.n_found + 1 if best else self.n_needed):
                best = _Passage(
                    len(window_counts) / len(self.shingles),
                    len(window_counts),
                    hits[left][0],
                    position,
                    self.license,
                )
        return best


class LicenseIndex:
    """MinHash LSH index of `templates`, given as (license, text) pairs with at least `shingle_words` words each.

    A passage containing `min_containment` of a template's shingles is missed with at most `miss_probability`.
    Words are runs of letters and digits, with A-Z lowercased. The index is broadcast to every executor.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_containment: float = 0.8,
        shingle_words: int = 3,
        miss_probability: float = 1e-6,
        rows_per_band: int = 1,
    ):
        words = TokenizedTexts(
            [text.encode() for _, text in templates], ASCII_SYMBOL_TRANSLATION
        )
        if not templates or words.counts.min() < shingle_words:
            raise ValueError(
                f"there must be templates, each of at least {shingle_words} words"
            )
        shingles, bounds = words.shingles(shingle_words)
        per_template = zip(templates, np.split(shingles, bounds[1:-1]))
        self._templates = [
            _Template(license, template_shingles, min_containment)
            for (license, _), template_shingles in per_template
        ]
        self._shingle_words = shingle_words

        n_bands = [
            compute_min_bands(
                template.least_similarity, rows_per_band, miss_probability
            )
            for template in self._templates
        ]
        seeds = np.arange(1, max(n_bands) * rows_per_band + 1)
        self._multipliers = (mix64(seeds).astype(np.uint32) | 1).reshape(
            -1, rows_per_band, 1, 1
        )
        # LSH buckets: band -> stride -> band key -> template indices.
        self._buckets = [defaultdict(dict) for _ in self._multipliers]
        for template_index, template in enumerate(self._templates):
            for band in range(n_bands[template_index]):
                key = _band_keys(
                    self._least_hashes(
                        band, template.shingles.astype(np.uint32)[:, None]
                    )
                )[0]
                self._buckets[band][template.stride].setdefault(int(key), []).append(
                    template_index
                )

    def scan(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return each text's matches in document order as (license, containment, start, end), in character offsets."""
        words = TokenizedTexts(texts, ASCII_SYMBOL_TRANSLATION)
        shingles, bounds = words.shingles(self._shingle_words)
        passages_by_text = [[] for _ in texts]
        for text_index, template_index in self.candidates(shingles, bounds):
            if passage := self._templates[template_index].best_passage(
                shingles[bounds[text_index] : bounds[text_index + 1]]
            ):
                passages_by_text[text_index].append(passage)
        return [
            self._matches(words, text_index, passages) if passages else []
            for text_index, passages in enumerate(passages_by_text)
        ]

    def candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return (text, template) index pairs where a window overlapping the text shares a bucket with the template."""
        pairs = set()
        for start, stride, template_index in set(self._collisions(shingles)):
            first_text, last_text = (
                np.searchsorted(
                    bounds,
                    [start, min(start + 2 * stride, len(shingles)) - 1],
                    side="right",
                )
                - 1
            )
            pairs.update(product(range(first_text, last_text + 1), [template_index]))
        return pairs

    def _collisions(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (window start, stride, template index) for each LSH collision.

        Windows may cross text boundaries, which doesn't cause missed matches.
        """
        max_stride = max(template.stride for template in self._templates)
        padding = mix64(
            np.arange(1, -len(shingles) % (2 * max_stride) + 2 * max_stride + 1)
        ).view(np.int64)
        blocks = (
            np.concatenate([shingles, padding])
            .astype(np.uint32)
            .reshape(-1, _MIN_STRIDE)
            .T.copy()
        )
        for band, buckets_by_stride in enumerate(self._buckets):
            minhashes, stride = self._least_hashes(band, blocks), _MIN_STRIDE
            while stride <= max(buckets_by_stride):
                window_minhashes = np.minimum(minhashes[:, :-1], minhashes[:, 1:])
                keys, buckets = _band_keys(window_minhashes), buckets_by_stride.get(
                    stride, {}
                )
                for window in np.flatnonzero(
                    np.isin(keys, np.array(list(buckets), np.uint32), kind="sort")
                ).tolist():
                    yield from (
                        (window * stride, stride, template_index)
                        for template_index in buckets[int(keys[window])]
                    )
                minhashes, stride = window_minhashes[:, ::2], 2 * stride

    def _least_hashes(self, band: int, blocks: np.ndarray) -> np.ndarray:
        """Compute the MinHash of each column of shingles for each row of the band."""
        return (blocks * self._multipliers[band]).min(axis=1)

    def _matches(
        self, words: TokenizedTexts, text_index: int, passages: list[_Passage]
    ) -> list[tuple]:
        """Convert passages to matches, keeping the best where they overlap (e.g. one notice matching two versions)."""
        selected = []
        for passage in sorted(passages, reverse=True):
            if all(
                passage.last < other.first or other.last < passage.first
                for other in selected
            ):
                selected.append(passage)
        selected.sort(key=lambda passage: passage.first)
        starts, ends = zip(
            *(
                (passage.first, passage.last + self._shingle_words)
                for passage in selected
            )
        )
        spans = words.character_spans(text_index, starts, ends)
        return [
            (passage.license, passage.containment, *span)
            for passage, span in zip(selected, spans)
        ]


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return `doc_id`, the sorted detected `licenses` and the supporting `matches` for each row of `docs`.

    A match is a template's best passage, with its `license`, `containment` and character offsets `start` and `end`
    (exclusive). Null and empty texts have no matches. Duplicate rows and rows with a null id are preserved.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index or LicenseIndex())
    matches = apply_to_texts(
        docs.sparkSession,
        lambda texts: broadcast_index.value.scan(texts),
        _MATCHES_TYPE,
    )
    scanned = docs.select("doc_id", matches.alias("matches"))
    return scanned.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


def _band_keys(minhashes: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(minhashes)
