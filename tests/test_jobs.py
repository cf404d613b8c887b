"""End-to-end tests for the layered pipeline and its incremental updates, run through the CLI on real text files."""

import csv
import re
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import odd_fleet
from tests.support import (
    WEEK_1,
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    pings,
    run_duckdb_sql,
    stopping_at_marker,
    values,
    write_tables,
)
from voltrail.cli import main
from voltrail.plans import corrections, layers, scooter_layers, tables
from voltrail.plans.refresh import (
    add_delivery,
    read_trip_pings,
    refresh_quality,
    refresh_silver,
)
from voltrail.queries import jobs, landing, scooters
from voltrail.scaling.joins import Lookup
from voltrail.schema import LOG_HEADER, TRIP_KEY
from voltrail.sources.inputs import read_table
from voltrail.sources.rules import default_rules
from voltrail.sources.warehouse import Warehouse

DERIVED_TABLES = (
    *(
        tables.STRUCTURAL,
        tables.DROPOUTS,
        tables.SCORECARD,
        tables.SCORE,
        tables.SILVER,
        tables.SESSIONS,
    ),
    *(
        tables.TRIPS,
        tables.PLUGIN_SESSIONS,
        tables.ENERGY,
        tables.EFFICIENCY,
        tables.HVAC,
    ),
)
SHEET_HEADERS = {
    "fuel_vehicles": (
        "VehId",
        "Vehicle Type",
        "Vehicle Class",
        "Transmission",
        "Generalized_Weight",
    ),
    "plugin_vehicles": (
        "VehId",
        "EngineType",
        "Vehicle Class",
        "Drive Wheels",
        "Generalized_Weight",
    ),
}


def command(*args):
    main([str(arg) for arg in args])


def write_logs(output_dir, prefix=""):
    files = defaultdict(str)
    for path, _, line in odd_fleet.tables()["log_lines"]:
        files[path] += line + "\n"
    for path in filter(lambda path: path.startswith(prefix), files):
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_text(files[path], encoding="utf-8")


def read_outputs(spark, root):
    """Return the rows of the derived and published tables, reading the latter as plain Parquet."""
    published_dirs = (*root.glob("reports/table=*"), *root.glob("serving/table=*"))
    rows_by_table = {
        table: Warehouse(spark, str(root)).read(table).collect()
        for table in DERIVED_TABLES
    }
    return rows_by_table | {
        path: [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
        for path in published_dirs
    }


def list_data_files(root):
    return {path.relative_to(root) for path in root.rglob("part-*")}


@pytest.fixture(scope="module")
def sheets(tmp_path_factory):
    paths = [
        tmp_path_factory.mktemp("sheets") / f"{name}.csv" for name in SHEET_HEADERS
    ]
    for path in paths:
        with path.open("w", newline="") as file:
            csv.writer(file).writerows(
                [SHEET_HEADERS[path.stem], *odd_fleet.tables()[path.stem]]
            )
    return ("--sheets", *paths)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory, sheets):
    base_dir = tmp_path_factory.mktemp("built")
    write_logs(base_dir)
    command(
        "run",
        "--warehouse",
        base_dir / "warehouse",
        "--logs",
        base_dir / "in",
        "--by-position",
        *sheets,
    )
    return base_dir / "warehouse"


@pytest.fixture
def root(built, tmp_path):
    """Return a copy of the fully built warehouse that a test can safely modify."""
    return shutil.copytree(built, tmp_path / "warehouse")


def test_full_run_writes_all_layers(spark, built, odd_dir):
    warehouse = Warehouse(spark, str(built))
    assert_matches_sql(
        warehouse.read(tables.EFFICIENCY), jobs.WAREHOUSE_FULL_RUN_SQL, odd_dir
    )
    bronze_dfs = layers.read_landed(warehouse), warehouse.read(tables.QUARANTINE)
    for df, sql in zip(
        bronze_dfs, (landing.BRONZE_LANDING_SQL, landing.BRONZE_QUARANTINE_SQL)
    ):
        _, expected = run_duckdb_sql(
            f"SELECT * EXCLUDE (file_path) FROM ({sql})", odd_dir
        )
        assert_same_rows(df.drop("load_seq", "file_path"), expected)
    assert [
        len(list((built / subdir).iterdir())) for subdir in ("reports", "serving")
    ] == [11, 5]
    for table in (tables.SCORECARD, tables.EFFICIENCY):
        (csv_path,) = (built / tables.csv_table_name(table)).glob("*.csv")
        header, *df = csv.reader(csv_path.read_text(encoding="utf-8").splitlines())
        assert (header, len(df)) == (
            warehouse.read(table).columns,
            warehouse.read(table).count(),
        )
        assert df == sorted(df)


def test_single_layer_run_overwrites_and_reports_only_its_tables(root, sheets, capsys):
    files_before = list_data_files(root)
    command("run", "--warehouse", root, "--layer", "silver", "--gap-ms", 1, *sheets)
    changed_tables = {path.parts[0] for path in files_before ^ list_data_files(root)}
    assert changed_tables == {
        tables.VEHICLES,
        tables.SILVER,
        tables.SESSIONS,
        tables.TRIPS,
    }
    report = capsys.readouterr().out
    assert "n_split_trips" in report and "overall_score" not in report


def test_layer_reports_missing_input_table(spark, tmp_path, sheets, capsys):
    with pytest.raises(SystemExit):
        command("run", "--warehouse", tmp_path, "--layer", "gold", *sheets)
    assert "silver_pings is missing or incomplete" in capsys.readouterr().err


def test_unknown_layer_is_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown layer 'platinum'"):
        layers.run(
            Warehouse(spark, str(tmp_path)),
            layers.PipelineInputs(spark.range(1), spark.range(1)),
            "platinum",
        )
    assert not list_data_files(tmp_path)


def test_streaming_ingestion_feeds_downstream_layers(spark, built, tmp_path, sheets):
    for depot in ("in/b", "in/a"):
        write_logs(tmp_path, depot)
        command("watch", "--warehouse", tmp_path / "live", "--logs", tmp_path / "in")
    command("run", "--warehouse", tmp_path / "live", "--layer", "silver", *sheets)
    assert_same_rows(
        *(
            Warehouse(spark, str(root)).read(tables.SESSIONS)
            for root in (tmp_path / "live", built)
        )
    )


@pytest.mark.parametrize(
    "flags, position", [([], (4.0, 5.0)), (["--by-title"], (5.0, 4.0))]
)
def test_stream_reports_swapped_headers_and_can_map_columns_by_name(
    spark, tmp_path, flags, position
):
    header = [*LOG_HEADER[:4], LOG_HEADER[5], LOG_HEADER[4], *LOG_HEADER[6:]]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "FLT_230102_week.csv").write_text(
        f"{','.join(header)}\n{','.join(map(str, range(22)))}\n"
    )
    command(
        "watch", "--warehouse", tmp_path / "live", "--logs", tmp_path / "in", *flags
    )
    warehouse = Warehouse(spark, str(tmp_path / "live"))
    assert values(warehouse.read(tables.BRONZE), "lat", "lon") == [position]
    assert values(warehouse.read(tables.HEADERS), "n_mistitled", "column_name") == [
        (2, "lat")
    ]


def test_interrupted_and_repeated_refreshes_match_full_rebuild(
    spark, root, tmp_path, sheets
):
    late_rows = odd_fleet.tables()["resent_pings"]

    def refresh(number):
        delivery_path = tmp_path / str(number) / "pings.parquet"
        command(
            "refresh",
            "--warehouse",
            root,
            "--delivery",
            delivery_path,
            "--number",
            number,
        )

    write_tables(tmp_path / "1", pings=late_rows)
    write_tables(
        tmp_path / "2", pings=[{**row, "ts_ms": 12_345} for row in late_rows[:3]]
    )
    with stopping_at_marker(6), pytest.raises(Stopped):
        refresh(1)
    for number in (1, 2, 1):
        refresh(number)
    refreshed = read_outputs(spark, root)
    command("compact", "--warehouse", root)
    assert_same_rows(
        Warehouse(spark, str(root)).read(tables.SESSIONS), refreshed[tables.SESSIONS]
    )

    for layer in layers.LAYERS[1:]:
        command("run", "--warehouse", root, "--layer", layer, *sheets)
    for table, rebuilt in read_outputs(spark, root).items():
        assert_same_rows(refreshed[table], rebuilt)


def test_single_trip_delivery_prunes_partitions_and_pushes_down_vehicle_filter(
    spark, built
):
    warehouse = Warehouse(spark, str(built))
    sessions_df = warehouse.read(tables.SESSIONS)
    veh_id, trip, _ = values(
        sessions_df.dropna(subset=TRIP_KEY)
        .groupBy(*TRIP_KEY)
        .count()
        .filter("count = 1")
    )[0]
    trip_pings_df = read_trip_pings(
        warehouse,
        Lookup.of_keys(pings(spark, {"veh_id": veh_id, "trip": trip}), TRIP_KEY),
        sessions_df,
    )
    assert_same_rows(
        trip_pings_df,
        layers.read_bronze(warehouse).filter(f"veh_id = {veh_id} AND trip = {trip}"),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*source_file#\d+ = \w+_week.csv",
        get_physical_plan(trip_pings_df),
    )
    assert re.search(
        rf"PushedFilters: \[[^]]*GreaterThanOrEqual\(veh_id,{veh_id}\)",
        get_physical_plan(trip_pings_df),
    )


def test_swapped_columns_are_mapped_by_name_and_reported_in_summary(
    spark, tmp_path, sheets, capsys
):
    header = [LOG_HEADER[0], LOG_HEADER[2], LOG_HEADER[1], *LOG_HEADER[3:]]
    (tmp_path / WEEK_1).write_text(f"{','.join(header)}\n1.5,70,3{',NaN' * 19}\n")
    command(
        "run",
        "--warehouse",
        tmp_path / "out",
        "--logs",
        tmp_path,
        "--layer",
        "bronze",
        *sheets,
    )
    assert values(
        layers.read_landed(Warehouse(spark, str(tmp_path / "out"))), *TRIP_KEY
    ) == [(3, 70)]
    assert WEEK_1 in capsys.readouterr().out.partition("Changed headers")[2]


def test_scooter_layers_can_run_individually(spark, odd_dir, tmp_path):
    inputs = (
        "--messages",
        odd_dir / "scooter_pings.parquet",
        "--bookings",
        odd_dir / "app_rides.parquet",
    )
    inputs += ("--rules", odd_dir / "range_rules.parquet")
    for layer in scooter_layers.LAYERS:
        command("scooters", "--warehouse", tmp_path, *inputs, "--layer", layer)
    output_tables = (
        tables.SCOOTER_HEALTH,
        tables.SCOOTER_DROPOUTS,
        tables.RIDES,
        tables.BOOKING_CHECKS,
    )
    for table in (
        *output_tables,
        tables.RIDE_EFFICIENCY,
        tables.PACK_DEGRADATION,
        tables.RIDERS,
    ):
        sql = getattr(scooters, f"{table.upper()}_SQL")
        assert_matches_sql(Warehouse(spark, str(tmp_path)).read(table), sql, odd_dir)


def test_refresh_reuses_gap_threshold_from_silver_build(spark, tmp_path):
    initial_df = pings(spark, {"ts_ms": 0}, {"ts_ms": 20}, {"ts_ms": 99})
    warehouse = Warehouse(spark, str(tmp_path), external={tables.BRONZE: initial_df})
    layers.build_silver(warehouse, gap_ms=10)
    refresh_silver(
        warehouse, add_delivery(warehouse, pings(spark, {"ts_ms": 10}), number=1)
    )
    assert values(warehouse.read(tables.SESSIONS), "session_key", "n_pings") == [
        ("1-1-0", 3),
        ("1-1-1", 1),
    ]


def test_delivery_is_counted_once_regardless_of_rebuild_order(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), external={tables.BRONZE: pings(spark, {"ts_ms": 5})}
    )
    rules_df = default_rules(spark)
    late_df = pings(spark, {"ts_ms": 0}).drop("rpm")
    for number in (1, 2):
        layers.build_quality(warehouse, rules_df)
        refresh_quality(warehouse, add_delivery(warehouse, late_df, number))
    assert values(
        warehouse.read(tables.STRUCTURAL), "n_rows", "n_dup_key", "n_out_of_order"
    ) == [(3, 1, 1)]
    assert (
        values(warehouse.read(tables.DROPOUTS), "max_null_run", "avg_null_run")
        == [(3, 3.0)] * 4
    )
    with pytest.raises(ValueError, match="above 2"):
        add_delivery(warehouse, late_df, number=0)


def test_delivery_with_null_source_file_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="source_file"):
        add_delivery(
            Warehouse(spark, str(tmp_path)),
            pings(spark, {"source_file": None}),
            number=1,
        )


def test_upsert_delivery_is_idempotent(spark, odd_dir, tmp_path):
    jobs.upsert_resent_pings(spark, str(odd_dir), str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    corrections.upsert_delivery(
        warehouse, read_table(spark, str(odd_dir), "resent_pings")
    )
    assert_matches_sql(
        warehouse.read(tables.CORRECTED), jobs.UPSERT_RESENT_PINGS_SQL, odd_dir
    )


def test_summary_sql_and_query_commands_print_results(built, odd_dir, capsys):
    command("summary", "--warehouse", built)
    assert "overall_score" in capsys.readouterr().out
    command("sql", "--warehouse", built, "SELECT DISTINCT verdict FROM trip_validation")
    assert "matches_trip" in capsys.readouterr().out
    command("query", "fleet.fleet_mix", "--data", odd_dir)
    assert "PHEV" in capsys.readouterr().out
