"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import WEEK_1, configured, parametrize_queries, get_physical_plan
from voltrail.operators import landing, tallies
from voltrail.operators.quality import run_column_checks
from voltrail.operators.sessions import SILVER_COLUMNS
from voltrail.plans.layers import build_bronze
from voltrail.queries import energy, fleet, positions, quality, scooters, sessions
from voltrail.schema import LOG_COLUMNS
from voltrail.sources.inputs import read_table
from voltrail.sources.logs import logs_from_table, logs_from_text, filter_weekly_files
from voltrail.sources.rules import collect_rules_for_columns
from voltrail.sources.warehouse import Warehouse

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def get_ping_scan_columns(plan):
    """Return the set of columns read by each scan of the pings table."""
    return [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"/pings\.parquet.*struct<(.*)>", plan)
    ]


def count_trip_shuffles(plan):
    return len(re.findall(r"Exchange hashpartitioning\([^)]*trip#", plan))


@parametrize_queries(
    sessions.unstored_silver,
    sessions.unstored_sessions,
    sessions.silver_report,
    sessions.gap_threshold_sweep,
    sessions.fill_short_dropouts,
    positions.gps_jumps,
    quality.structural_checks,
    quality.dropout_runs,
    quality.dropout_episodes,
)
def test_pings_are_scanned_shuffled_and_sorted_once(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (
        len(get_ping_scan_columns(plan)),
        count_trip_shuffles(plan),
        plan.count("- Sort "),
    ) == (1, 1, 1)


def test_silver_queries_prune_unused_columns(spark, data_dir):
    assert get_ping_scan_columns(
        get_physical_plan(sessions.unstored_silver(spark, data_dir))
    ) == [set(SILVER_COLUMNS)]
    required_cols = {"load_seq", "source_file", "veh_id", "trip", "ts_ms"}
    assert get_ping_scan_columns(
        get_physical_plan(sessions.silver_report(spark, data_dir))
    ) == [required_cols]


def test_session_energy_filters_to_plugin_vehicles_before_shuffle(spark, data_dir):
    plan = get_physical_plan(energy.plan_session_energy(spark, data_dir))
    assert count_trip_shuffles(plan) == 1
    assert re.search(
        r"Exchange hashpartitioning\([^)]*trip#.*LeftSemi.*/pings\.parquet",
        plan,
        re.DOTALL,
    )


def test_trip_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(trip,99)" in get_physical_plan(
        energy.soc_curve(spark, str(odd_dir))
    )


def test_null_and_range_checks_share_one_scan_without_join(spark, data_dir):
    rules = collect_rules_for_columns(
        read_table(spark, data_dir, "range_rules"), LOG_COLUMNS
    )
    checks_df = run_column_checks(
        read_table(spark, data_dir, "pings"), LOG_COLUMNS, rules
    )
    assert len(
        get_ping_scan_columns(get_physical_plan(checks_df))
    ) == 1 and "Join" not in get_physical_plan(checks_df)


def test_quality_layer_shuffles_pings_once(spark, data_dir):
    plan = get_physical_plan(tallies.trip_counts(read_table(spark, data_dir, "pings")))
    assert (len(get_ping_scan_columns(plan)), plan.count("Exchange")) == (1, 1)


def test_bronze_layer_reads_each_line_once(spark, data_dir):
    n_read = spark.sparkContext.accumulator(0)

    def count_reads(batch):
        n_read.add(len(batch))
        return batch

    lines_df = filter_weekly_files(read_table(spark, data_dir, "log_lines"))
    build_bronze(
        Warehouse(spark),
        logs_from_table(
            lines_df.withColumn("line", F.arrow_udf(count_reads, "string")("line"))
        ),
    )
    assert n_read.value == lines_df.count()


def test_landing_does_not_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(
        landing.land(read_table(spark, data_dir, "log_lines"))
    )


def test_text_landing_codegen_stays_below_jit_method_limit(spark, tmp_path, capsys):
    (tmp_path / WEEK_1).write_text("header\n")
    logs = logs_from_text(spark, str(tmp_path))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        landing.with_load_order(landing.land_all_lines(logs.lines), logs.files).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )


@parametrize_queries(
    energy.drivetrain_efficiency,
    energy.cold_weather_penalty,
    energy.inefficient_routes,
    fleet.fleet_usage_rollup,
    quality.sensor_spikes,
    scooters.unbooked_rides,
    scooters.scooter_efficiency_by_temp,
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        get_physical_plan(query(spark, data_dir)),
    )
