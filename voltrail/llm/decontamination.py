"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

The corpus and benchmark are normalised the same way: A-Z are lowercased, and words are split on runs of
non-alphanumeric ASCII characters. The automaton's alphabet is the benchmark vocabulary and its patterns are all
sliding windows of words (n-grams), so one pass over a text finds every match regardless of the number of items.
Texts are scanned map-side and never shuffled.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.numbers import total
from voltrail.functions.rows import to_aliased_columns, union_by_name
from voltrail.llm.arrays import lengths_to_bounds, get_parent_indices, concat_ranges
from voltrail.llm.automaton import Automaton, PatternMatches
from voltrail.llm.batches import apply_to_texts
from voltrail.llm.words import ASCII_SYMBOL_TRANSLATION, TokenizedTexts
from voltrail.scaling.joins import Lookup
from voltrail.sources.scratch import materialize

WINDOW_WORDS = 10
# An automaton uses up to 160 bytes of Python worker memory per benchmark word.
AUTOMATON_TEXT_BYTES = 2**23

_SPAN_TYPE = "struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>"
_FINDINGS_TYPE = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: array<{_SPAN_TYPE}>>"
)
# Include the id in the join key to avoid skew: a third of all rows may share one text, but few also share an id.
_ROW_KEY = ("doc_id", "digest")

_WORDS_IN_SPANS = """aggregate(
    spans,
    named_struct('n', 0L, 'reach', 0L),
    (seen, span) -> named_struct(
        'n', seen.n + greatest(0L, span.end_word - greatest(span.first_word, seen.reach)),
        'reach', greatest(seen.reach, span.end_word)),
    seen -> seen.n)"""


class _WindowIndex:
    """Automaton over all word windows in `texts`, with an inverted index from each window to its texts."""

    def __init__(self, texts: Sequence[bytes], window_words: int):
        words = TokenizedTexts(texts, ASCII_SYMBOL_TRANSLATION)
        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        text_indices = get_parent_indices(lengths_to_bounds(n_windows))
        starts = concat_ranges(words.bounds[:-1], n_windows)
        encoded = words.spelled().dictionary_encode()
        self._alphabet = encoded.dictionary
        self._automaton = Automaton(
            encoded.indices.to_numpy() + 1,
            starts,
            words.counts[text_indices].clip(0, window_words),
        )
        order = np.argsort(self._automaton.accepting)
        self._states = self._automaton.accepting[order].astype(np.int64)
        self._holders = text_indices[order]

    def find(self, words: TokenizedTexts) -> PatternMatches:
        """Return the matches that do not cross a text boundary."""
        matches = self._automaton.find(
            pc.index_in(words.spelled(), self._alphabet).fill_null(-1).to_numpy() + 1
        )
        is_within_text = (
            matches.firsts
            >= words.bounds[np.searchsorted(words.bounds, matches.ends) - 1]
        )
        return PatternMatches(*(column[is_within_text] for column in matches))

    def holders(self, states: np.ndarray) -> list[int]:
        """Return the indices of the texts containing a window accepted by any of `states`."""
        starts, ends = np.searchsorted(self._states, np.unique(states) + [[0], [1]])
        return np.unique(self._holders[concat_ranges(starts, ends - starts)]).tolist()


class WindowMatcher:
    """Searches texts for word windows from benchmark `items`, given as (id, text) pairs.

    Only the items are broadcast to the executors. Each Python worker builds the automaton lazily on first use.
    """

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        self._items = items
        self._window_words = window_words

    @cached_property
    def _windows(self) -> _WindowIndex:
        return _WindowIndex([text for _, text in self._items], self._window_words)

    def scan(self, texts: list[bytes]) -> list[tuple]:
        """Return the word count, sorted ids of matched items and matched spans for each text."""
        words = TokenizedTexts(texts, ASCII_SYMBOL_TRANSLATION)
        matches = self._windows.find(words)
        findings = [(n_words, [], []) for n_words in words.counts.tolist()]
        for i, (start, end) in enumerate(
            pairwise(np.searchsorted(matches.ends, words.bounds, side="right").tolist())
        ):
            if start < end:
                starts, ends, states = (column[start:end] for column in matches)
                item_ids = {
                    self._items[item_index][0]
                    for item_index in self._windows.holders(states)
                } - {None}
                spans = _merge_match_spans(
                    words, i, starts - words.bounds[i], ends - words.bounds[i]
                )
                findings[i] = (int(words.counts[i]), sorted(item_ids), spans)
        return findings


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and the matched `item_ids` and `spans` for each row of `docs`.

    `benchmark` has an `item_id` and `text_columns`, such as a question and an answer. A word counts as a hit if it
    is part of a match of `window_words` consecutive words from a benchmark text, or of an entire shorter text. Each
    span holds the word range [`first_word`, `end_word`) and the original character range [`start`, `end`).

    Texts that are null or have no words produce no hits or windows. Items with a null id are matched but not listed.
    Duplicate items count once; duplicate documents and documents with a null id each get their own row.
    An empty benchmark matches nothing. A benchmark larger than `automaton_text_bytes` is processed in shards, which
    gives the same counts and ids, although spans from different shards may overlap.
    """
    findings_df = _with_findings(
        docs.select("doc_id", "text"),
        benchmark,
        text_columns,
        window_words,
        automaton_text_bytes,
    )
    return findings_df.selectExpr(
        "document.doc_id", "n_words", f"{_WORDS_IN_SPANS} AS n_hit", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` reports no matches."""
    findings_df = _with_findings(
        docs, benchmark, text_columns, window_words, automaton_text_bytes
    )
    return findings_df.filter("size(spans) = 0").select("document.*")


def _with_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str],
    window_words: int,
    automaton_text_bytes: int,
) -> DataFrame:
    """Return each input row as a `document` struct with its `n_words`, `item_ids` and `spans`."""
    spark = docs.sparkSession
    texts = F.explode(
        F.array(*(F.col(name).cast("string").cast("binary") for name in text_columns))
    )
    items = (
        benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
        .filter("text IS NOT NULL")
        .distinct()
    )
    n_shards = (
        items.selectExpr(total("length(text)")).first()[0] // automaton_text_bytes + 1
    )

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        ).collect()
        matcher = spark.sparkContext.broadcast(
            WindowMatcher(
                [(item_id, bytes(text)) for item_id, text in shard_items], window_words
            )
        )
        return apply_to_texts(
            spark, lambda batch: matcher.value.scan(batch), _FINDINGS_TYPE
        ).alias("found")

    keyed_df = docs.selectExpr(
        "doc_id", "text", "sha2(text, 256) AS digest", "struct(*) AS document"
    )
    first_shard_df = keyed_df.select(*_ROW_KEY, "document", match_shard(0)).select(
        *_ROW_KEY, "document", "found.*"
    )
    if n_shards == 1:
        return first_shard_df

    other_shard_dfs = (
        keyed_df.select(*_ROW_KEY, F.inline(F.array(match_shard(shard))))
        for shard in range(1, n_shards)
    )
    hits_df = union_by_name(
        *(
            materialize(shard_df.filter("size(spans) > 0"))
            for shard_df in other_shard_dfs
        )
    )
    array_columns = ("item_ids", "spans")
    grouped_hits_df = hits_df.groupBy(*_ROW_KEY).agg(
        *to_aliased_columns(
            {f"more_{name}": f"flatten(collect_set({name}))" for name in array_columns}
        )
    )
    merge_exprs = {
        name: f"array_sort(array_union({name}, coalesce(more_{name}, array())))"
        for name in array_columns
    }
    return (
        Lookup.computed_once(grouped_hits_df, _ROW_KEY)
        .join(first_shard_df, "left")
        .select("document", "n_words", *to_aliased_columns(merge_exprs))
    )


def _merge_match_spans(
    words: TokenizedTexts, text_index: int, starts: np.ndarray, ends: np.ndarray
) -> list[tuple]:
    """Merge a text's overlapping or adjacent matches into spans with word and character offsets."""
    n_positions = words.counts[text_index] + 1
    is_hit = (
        np.cumsum(
            np.bincount(starts, minlength=n_positions)
            - np.bincount(ends, minlength=n_positions)
        )
        > 0
    )
    runs = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
    return [
        (*run, *char_span)
        for run, char_span in zip(
            runs.tolist(), words.character_spans(text_index, *runs.T)
        )
    ]
