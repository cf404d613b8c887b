from pathlib import Path

import pytest

from tests.support import create_df, values
from voltrail.schema import GAUGES, RULE_SCHEMA
from voltrail.sources.rules import (
    RangeRule,
    default_rules,
    read_rules,
    collect_rules_for_columns,
)
from voltrail.sources.scratch import materialize, create_scratch_folder, scratch_scope
from voltrail.sources.sheets import conform_sheets, read_sheet


def test_csv_sheets_with_different_headers_conform_to_one_schema(spark, tmp_path):
    (tmp_path / "fuel.csv").write_text(
        'VehId,Vehicle Type,Vehicle Class,Generalized_Weight\n1,ice ,"Van, big",n/a\n'
    )
    (tmp_path / "plug.csv").write_text(
        "Generalized_Weight,EngineType,Wheels,VehId,Vehicle Class\n3500,EV,4,1,\n"
    )
    vehicles = conform_sheets(
        *(read_sheet(spark, str(tmp_path / name)) for name in ("fuel.csv", "plug.csv"))
    )
    assert values(vehicles) == [(1, "EV", None, 3500.0), (1, "ice ", "Van, big", None)]


def test_sheet_missing_required_column_is_rejected(spark):
    with pytest.raises(ValueError, match="engine_type"):
        conform_sheets(create_df(spark, "vehid bigint", []))


def test_rules_are_read_from_csv_and_match_columns_exactly(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text(
        'column,min_value,max_value,description\nrpm,0,8e3,"fast, hot"\nRPM,0,1,\nwings,0,2,\n'
    )
    assert collect_rules_for_columns(read_rules(spark, str(path)), GAUGES) == [
        RangeRule("rpm", 0.0, 8000.0)
    ]


def test_default_rules_cover_every_gauge(spark):
    assert [
        rule.column for rule in collect_rules_for_columns(default_rules(spark), GAUGES)
    ] == list(GAUGES)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("rpm", 0.0, 1.0)] * 20, "more than one"),
        ([("rpm", None, 1.0)], "lacks a limit"),
    ],
)
def test_duplicate_or_incomplete_rules_are_rejected(spark, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        collect_rules_for_columns(create_df(spark, RULE_SCHEMA, rows), GAUGES)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
    with scratch_scope(spark):
        inner = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert inner.exists()
    assert outer.exists() and not inner.exists()
