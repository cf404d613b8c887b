import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, create_df
from voltrail.llm.arrays import lengths_to_bounds
from voltrail.llm.automaton import Automaton
from voltrail.llm.decontamination import drop_contaminated, find_contamination

# The benchmark items are synthetic.
QUESTION = "Which river flows through the old town of Île-Verte, and where does it end?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"Say: {QUESTION}"),
    (3, "Forty-two apples"),
    (4, "la la"),
    (5, prose(40, "item")),
    (6, "?!"),
    (7, None),
    (None, "an item that has no id"),
]
ROWS = [
    (1, f"Ça va 😀. {QUESTION.upper().replace('ÎLE', 'Île')} Next."),
    (2, "which river flows through the old town of île verte and"),
    (3, "river flows through the old town of Île Verte"),
    (4, "forty two apples; FORTY\ntwo--apples, forty two applesauce"),
    (5, "la la la la, bla la"),
    (6, f"{LONG_TEXT} {prose(40, 'item')}"),
    (7, "An item that has no id."),
    (8, "forty two"),
    (9, "apples"),
    (None, "forty two apples"),
    *EDGE_CASE_ROWS,
]


def split_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows):
    ngram_index = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words, matched_positions, item_ids = split_words(text), set(), set()
        for size in set(map(len, ngram_index)):
            for start in (
                n
                for n in range(len(words) - size + 1)
                if words[n : n + size] in ngram_index
            ):
                matched_positions.update(range(start, start + size))
                item_ids.update(ngram_index[words[start : start + size]])
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, item_ids - {None})
        )


@pytest.fixture
def items(spark):
    return create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "limits", [{}, {"automaton_text_bytes": 200}], ids=["whole", "in parts"]
)
def test_contamination_matches_brute_force(spark, items, limits):
    assert_same_rows(
        find_contamination(documents(spark, ROWS), items, **limits).drop("spans"),
        brute_force_contamination(ROWS),
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=7), max_size=12),
    st.integers(0, 400),
)
def test_automaton_finds_overlapping_nested_and_cross_lane_patterns(
    patterns, n_symbols
):
    symbols = np.array(sum(patterns, []), int)
    lengths = np.array(list(map(len, patterns)), int)
    text = np.random.default_rng(n_symbols).integers(0, 10, n_symbols) % (
        symbols.max(initial=0) + 1
    )
    automaton = Automaton(symbols, lengths_to_bounds(lengths)[:-1], lengths)
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, automaton.accepting)
        for start in range(n_symbols)
        if text[start : start + len(pattern)].tolist() == pattern
    }
    assert sorted(zip(*automaton.find(text))) == sorted(expected)


def test_megabyte_benchmark_uses_single_scan(spark):
    result = find_contamination(
        documents(spark, ROWS[5:7]),
        create_df(spark, "item_id int, text string", [(1, LONG_TEXT)]),
    )
    assert "Join" not in get_physical_plan(result)
    assert_same_rows(
        result.select("doc_id", "n_hit"), [(6, len(split_words(LONG_TEXT))), (7, 0)]
    )


def test_span_offsets_refer_to_original_text(spark, items):
    spans = dict(
        find_contamination(documents(spark, ROWS[:4]), items)
        .select("doc_id", "spans")
        .collect()
    )
    matched_texts = {
        doc_id: [text[span.start : span.end] for span in spans[doc_id]]
        for doc_id, text in ROWS[:4]
    }
    assert matched_texts[1] == [
        "WHICH RIVER FLOWS THROUGH THE OLD TOWN OF Île-VERTE, AND WHERE DOES IT END"
    ]
    assert matched_texts[4] == ["forty two apples; FORTY\ntwo--apples"]


def test_matches_both_question_and_answer_columns(spark):
    qa_df = create_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", QUESTION, "forty-two apples")],
    )
    result = find_contamination(
        documents(spark, ROWS[:5]), qa_df, ["question", "answer"]
    )
    assert_same_rows(
        result.filter("n_hit > 0").select("doc_id", "item_ids"),
        [(1, ["q1"]), (4, ["q1"])],
    )


def test_preserves_clean_rows_in_single_scan_without_shuffle(spark, items):
    clean_df = drop_contaminated(documents(spark, ROWS), items)
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert_same_rows(
        clean_df,
        with_conflicting_columns(
            row
            for row, (_, _, n_hit, _) in zip(ROWS, brute_force_contamination(ROWS))
            if not n_hit
        ),
    )


def test_empty_inputs_produce_no_matches(spark, items):
    assert find_contamination(documents(spark, []), items).collect() == []
    assert drop_contaminated(documents(spark, ROWS), items.limit(0)).count() == len(
        ROWS
    )
