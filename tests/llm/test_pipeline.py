"""End-to-end pipeline tests on a corpus with a case for each stage. The toxic terms and benchmark are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_valid_sequences
from tests.support import assert_same_rows, to_arrow, values

BENCHMARK_ITEM = prose(25, "item")
CLEAN_ROWS = [(n, prose(120, n)) for n in range(100)]
TOXIC_ROWS = [(n, f"{prose(50, n)} zorgle blatch") for n in range(100, 130)]
COPIED_ROWS = [
    (200, CLEAN_ROWS[0][1]),
    (201, make_near_duplicate(CLEAN_ROWS[1][1], 1, 0)),
    (202, f"{prose(80, 202)} {BENCHMARK_ITEM}"),
]
ROWS = [*CLEAN_ROWS, *TOXIC_ROWS, *COPIED_ROWS, *EDGE_CASE_ROWS]

# Rows each filter stage should drop. Among null and empty texts, only the row with the largest ID is kept.
REMOVED_BY_STAGE = [
    TOXIC_ROWS,
    [CLEAN_ROWS[0], (9_001, None), (None, None), EDGE_CASE_ROWS[7]],
    [COPIED_ROWS[1]],
    [COPIED_ROWS[2]],
]


def write_input_tables(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        to_arrow("doc_id bigint, toxic int", labels), data_dir / "labels.parquet"
    )
    pq.write_table(
        to_arrow("item_id bigint, text string", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Return a list that captures each stage's input DataFrame as the pipeline runs."""
    captured = []

    def spy_on(stage):
        return lambda spark, docs, sf_dir: captured.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return captured


def test_stages_drop_expected_rows_and_pack_remaining_rows(
    spark, tmp_path, stage_inputs, plain_ids
):
    labels = [(n, int(n >= 100)) for n in range(10, 120)]
    packed = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, ROWS, labels, [(1, BENCHMARK_ITEM)])
    )
    remaining = list(ROWS)
    for docs, removed in zip(stage_inputs[1:], REMOVED_BY_STAGE, strict=True):
        for row in removed:
            remaining.remove(row)
        assert_same_rows(docs, with_conflicting_columns(remaining))
    assert sum(values(packed, "length")) == sum(
        len(plain_ids(text)) for _, text in remaining
    )
    assert set(values(packed, "doc_id")) == {doc_id for doc_id, _ in remaining}
    assert count_valid_sequences(packed, 4_096) > 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
