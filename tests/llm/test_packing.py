from bisect import bisect_left, insort
from itertools import groupby
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, configured, create_df, values
from voltrail.llm.packing import assemble_sequences, pack_best_fit, split_into_pieces

CAPACITY = 512

RANDOM = Random(0)
LENGTH_DISTRIBUTIONS = {
    "like documents": [
        min(CAPACITY, int(RANDOM.lognormvariate(4.4, 1)) + 1) for _ in range(6_000)
    ],
    "a third alike": [
        RANDOM.choice((9, RANDOM.randint(1, 99), RANDOM.randint(1, CAPACITY)))
        for _ in range(6_000)
    ],
    "just over half": [CAPACITY // 2 + 1] * 300,
    "tiny": [1] * 5_000,
}


def make_pieces_df(spark, lengths):
    return create_df(
        spark,
        "doc_id bigint, piece int, length bigint",
        ((n, 0, length) for n, length in enumerate(lengths)),
    )


def count_best_fit_bins(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else CAPACITY) - length,
        )
    return len(free_space)


def count_valid_sequences(packed, capacity=CAPACITY):
    sequences = [
        list(pieces)
        for _, pieces in groupby(
            values(packed, "sequence_id", "offset", "length"), lambda row: row[0]
        )
    ]
    for pieces in sequences:
        end_offsets = np.cumsum([length for *_, length in pieces]).tolist()
        assert [offset for _, offset, _ in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, name):
    packed = pack_best_fit(make_pieces_df(spark, LENGTH_DISTRIBUTIONS[name]), CAPACITY)
    assert values(packed, "doc_id", "length") == list(
        enumerate(LENGTH_DISTRIBUTIONS[name])
    )
    assert count_valid_sequences(packed) <= 1.003 * count_best_fit_bins(
        LENGTH_DISTRIBUTIONS[name]
    )


def test_assigns_best_fit_bin_regardless_of_partitioning(spark):
    pieces = make_pieces_df(spark, [90, 80, 70, 70, 60, 29, 29, 9]).selectExpr(
        "*", "'own' AS item", "-1 AS offset"
    )
    columns = ("sequence_id", "offset", "length", "doc_id", "item")
    packed_rows = values(pack_best_fit(pieces, 100), *columns)
    bins = sorted(
        [row[2] for row in group]
        for _, group in groupby(packed_rows, lambda row: row[0])
    )
    assert bins == [[60], [70, 29], [70, 29], [80], [90, 9]] and {
        row[-1] for row in packed_rows
    } == {"own"}
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            values(pack_best_fit(pieces.repartition(5), 100), *columns) == packed_rows
        )


def test_documents_can_be_reconstructed_from_sequences(spark, vocabulary, plain_ids):
    rows = [
        *((n, prose(9 * n, n)) for n in range(40)),
        (50, "a " * (CAPACITY - 1)),
        (51, "a " * CAPACITY),
        *EDGE_CASE_ROWS,
    ]
    packed = pack_best_fit(
        split_into_pieces(documents(spark, rows), vocabulary, CAPACITY), CAPACITY
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    assert count_valid_sequences(packed) == len(sequences)
    actual = (
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed.collect()
    )
    expected = (
        (doc_id, start // CAPACITY, start, plain_ids(text)[start : start + CAPACITY])
        for doc_id, text in rows
        for start in range(0, len(plain_ids(text)), CAPACITY)
    )
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        pack_best_fit(
            split_into_pieces(documents(spark, []), vocabulary, CAPACITY), CAPACITY
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_best_fit(make_pieces_df(spark, [5, length]), CAPACITY)
