from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    LARGE_TABLE_CONF,
    Stopped,
    configured,
    stopping_at_marker,
    create_df,
    values,
)
from voltrail.scaling.joins import Lookup
from voltrail.settings import MAX_PATCHES
from voltrail.sources.warehouse import IncompleteTableError, Warehouse

INITIAL_ROWS = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("notes", notes(spark, *INITIAL_ROWS))
    return warehouse


def notes(spark, *rows):
    return create_df(spark, "id bigint, note string", rows)


def ids(spark, *keys):
    return Lookup(create_df(spark, "id bigint", ((key,) for key in keys)), ["id"])


def make_failing_df(spark):
    return spark.range(0, 5, 1, 5).selectExpr(
        "id", "string(assert_true(id < 4)) AS note"
    )


def list_data_files(warehouse, name):
    return set(Path(warehouse.path(name)).rglob("part-*"))


def test_write_overwrites_rows_and_patches(spark, warehouse):
    warehouse.patch("notes", notes(spark, (3, "x")), ids(spark, 3))
    for note in "xyz":
        warehouse.write("notes", notes(spark, (9, note)))
        assert values(warehouse.read("notes")) == [(9, note)]


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.write("notes", make_failing_df(spark))
    with stopping_at_marker(0), pytest.raises(Stopped):
        warehouse.write("notes", notes(spark, (8, "unannounced")))
    assert values(Warehouse(spark, warehouse.root).read("notes")) == INITIAL_ROWS
    assert values(warehouse.write("notes", notes(spark, (9, "z")))) == [(9, "z")]


def test_reader_is_isolated_from_next_write(spark, warehouse):
    snapshot_df = warehouse.read("notes")
    warehouse.write("notes", snapshot_df.filter("id = 2"))
    assert (values(snapshot_df), values(warehouse.read("notes"))) == (
        INITIAL_ROWS,
        [(2, "c")],
    )


def test_publish_writes_plain_parquet_and_overwrites_only_on_success(spark, warehouse):
    def read_published_rows():
        return [
            tuple(row)
            for row in spark.read.parquet(
                warehouse.path("serving/table=notes")
            ).collect()
        ]

    warehouse.publish(
        "serving/table=notes", notes(spark, *reversed(INITIAL_ROWS)), order=["note"]
    )
    with pytest.raises(PySparkException):
        warehouse.publish("serving/table=notes", make_failing_df(spark))
    assert read_published_rows() == INITIAL_ROWS
    warehouse.publish("serving/table=notes", notes(spark))
    assert read_published_rows() == []


def test_patch_on_missing_table_raises(spark, warehouse):
    with pytest.raises(IncompleteTableError):
        warehouse.patch("never_written", notes(spark, (1, "x")), ids(spark, 1))


def test_read_prunes_partitions(spark, warehouse):
    for batch in range(2):
        warehouse.append(
            "log", notes(spark, (1, "a"), (2, f"b{batch}")), batch, partition_by="id"
        )
    pruned_df = warehouse.read("log", partitions=lambda value: value == "2")
    assert values(pruned_df) == [(2, "b0"), (2, "b1")] and all(
        "/id=2/" in file for file in pruned_df.inputFiles()
    )
    assert warehouse.read("log", partitions=lambda value: False).collect() == []


def test_append_overwrites_batch_with_same_id(spark, warehouse):
    for batch, note in ((0, "a"), (1, "lost"), (1, "b")):
        warehouse.append("log", notes(spark, (batch, note)), batch)
    assert values(warehouse.read("log")) == [(0, "a"), (1, "b")]
    assert values(warehouse.read("log", before_batch=1)) == [(0, "a")]
    with pytest.raises(ValueError, match="written whole"):
        warehouse.append("notes", notes(spark), 0)


@pytest.mark.parametrize(
    "limits", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_patches_update_insert_and_delete_by_key(spark, warehouse, limits):
    with configured(spark, limits):
        warehouse.patch(
            "notes",
            notes(spark, (1, "x"), (3, "y"), (4, "gone")),
            ids(spark, 1, 3, 4, None),
        )
        warehouse.patch("notes", notes(spark, (3, "z")), ids(spark, 3, 4))
        assert values(warehouse.read("notes")) == [(1, "x"), (2, "c"), (3, "z")]


def test_patch_does_not_rewrite_base_files_until_compaction_is_due(spark, warehouse):
    base_files = list_data_files(warehouse, "notes")
    with configured(spark, {MAX_PATCHES: 1}):
        warehouse.patch("notes", notes(spark, (1, "x")), ids(spark, 1))
        warehouse.compact("notes", if_due=True)
        assert all(
            "_patches" in file.parts
            for file in list_data_files(warehouse, "notes") ^ base_files
        )
        warehouse.patch("notes", notes(spark), ids(spark, 2))
        files_before = list_data_files(warehouse, "")
        warehouse.compact("notes", if_due=True)
    assert values(warehouse.read("notes")) == [(1, "x"), (None, "d")]
    assert {
        file.as_uri() for file in list_data_files(warehouse, "") - files_before
    } == set(warehouse.read("notes").inputFiles())


def test_uncommitted_patch_is_not_visible(spark, warehouse):
    with stopping_at_marker(0), pytest.raises(Stopped):
        warehouse.patch("notes", notes(spark, (1, "x")), ids(spark, 1))
    assert values(warehouse.read("notes")) == INITIAL_ROWS


def test_interrupted_compaction_preserves_patches(spark, warehouse):
    warehouse.patch("notes", notes(spark, (1, "x")), ids(spark, 1))
    with stopping_at_marker(0), pytest.raises(Stopped):
        warehouse.compact("notes")
    warehouse.patch("notes", notes(spark), ids(spark, 2))
    warehouse.compact("notes")
    assert values(warehouse.read("notes")) == [(1, "x"), (None, "d")]


def test_publish_csv_writes_requested_number_of_sorted_files(spark, warehouse):
    summary_df = warehouse.write("few", notes(spark, (2, 'a "b", c'), (1, " x")))
    for expected in (
        ['id,note\n1, x\n2,"a ""b"", c"\n'],
        ["id,note\n1, x\n", 'id,note\n2,"a ""b"", c"\n'],
    ):
        warehouse.publish_csv(
            "csv/table=notes", summary_df, ["id"], n_files=len(expected)
        )
        assert [
            file.read_text() for file in sorted(list_data_files(warehouse, "csv"))
        ] == expected
