"""The medallion pipeline: raw logs to bronze, then quality, silver, gold, reports and export.

Each layer reads only persisted upstream tables and overwrites only its own, so any layer can run independently,
and an interrupted run is recovered by rerunning its layer.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from voltrail.functions.numbers import total
from voltrail.operators import energy, landing, quality, reports, sessions, tallies
from voltrail.operators.fleet import plugin_vehicles
from voltrail.operators.positions import sample_positions
from voltrail.operators.serving import denormalise_sessions
from voltrail.plans import tables
from voltrail.plans.concurrency import run_concurrently
from voltrail.schema import TRIP_KEY
from voltrail.sources.logs import WeeklyLogs, list_files
from voltrail.sources.rules import collect_rules_for_columns
from voltrail.sources.scratch import scratch_scope
from voltrail.sources.warehouse import Warehouse

LAYERS = ("bronze", "quality", "silver", "gold", "reports", "export")

# Sort keys for the chart datasets that are plotted in their stored order.
_REPORT_SORT_KEYS = {
    "null_rate_matrix": ["source_file"],
    "weekly_volume": ["week_start", "source_file"],
}


@dataclass(frozen=True)
class PipelineInputs:
    """External inputs to a pipeline run. `open_logs` takes the number of files to load, or None."""

    vehicles: DataFrame
    rules: DataFrame
    open_logs: Callable[[int | None], WeeklyLogs] | None = None


def run(
    warehouse: Warehouse,
    inputs: PipelineInputs,
    layer: str = "all",
    *,
    first_files: int | None = None,
    by_title: bool = False,
    gap_ms: int = sessions.DEFAULT_GAP_MS,
) -> None:
    """Reload the vehicle table, then build the named layer, or all of them.

    A full run builds the layers in dependency order and runs independent layers concurrently.
    """
    if layer not in ("all", *LAYERS):
        raise ValueError(
            f"unknown layer {layer!r}; choose 'all' or one of {', '.join(LAYERS)}"
        )
    if layer in ("all", "bronze") and inputs.open_logs is None:
        raise ValueError("the bronze layer needs log files")
    builders = {
        "bronze": lambda: build_bronze(
            warehouse, inputs.open_logs(first_files), by_title
        ),
        "quality": lambda: build_quality(warehouse, inputs.rules),
        "silver": lambda: build_silver(warehouse, gap_ms),
        "gold": lambda: build_gold(warehouse),
        "reports": lambda: build_reports(warehouse),
        "export": lambda: build_export(warehouse),
    }

    def build_layer(name: str) -> None:
        with scratch_scope(warehouse.spark):
            builders[name]()

    load_vehicles = partial(warehouse.write, tables.VEHICLES, inputs.vehicles)
    if layer != "all":
        load_vehicles()
        build_layer(layer)
        return
    run_concurrently(warehouse.spark, load_vehicles, partial(build_layer, "bronze"))
    build_to_gold(warehouse, inputs.rules, gap_ms)
    run_concurrently(
        warehouse.spark, partial(build_layer, "reports"), partial(build_layer, "export")
    )


def build_bronze(
    warehouse: Warehouse, logs: WeeklyLogs, by_title: bool = False
) -> None:
    """Write the typed pings with their load order, the quarantine table and the per-file header checks.

    Lines are parsed once. Fields are mapped by position, or by header name if `by_title` is set. Pings are
    partitioned by source file and sorted by trip, so that a refresh can prune other weeks and vehicles.
    """
    landed = landing.land_all_lines(
        landing.by_title(logs.lines) if by_title else logs.lines
    )
    clustered = landing.with_load_order(landed, logs.files).sortWithinPartitions(
        "source_file", *TRIP_KEY
    )
    raw_lines = warehouse.write(
        tables.BRONZE, clustered, partition_by="source_file"
    ).filter("line IS NOT NULL")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            tables.QUARANTINE, landing.quarantine_malformed_lines(raw_lines)
        ),
        lambda: warehouse.write(tables.HEADERS, landing.check_headers(raw_lines)),
    )


def read_landed(warehouse: Warehouse) -> DataFrame:
    """Read the pings ingested from the log files, excluding late deliveries."""
    return landing.select_landed_pings(warehouse.read(tables.BRONZE))


def read_bronze(warehouse: Warehouse) -> DataFrame:
    """Read all landed pings and late deliveries, with their load order in `load_seq`."""
    pings = read_landed(warehouse)
    if "load_seq" not in pings.columns:
        # Streaming ingests files in arbitrary order, so the load order is assigned at read time.
        pings = landing.with_load_order(pings, list_files(pings))
    if warehouse.has(tables.DELIVERIES):
        pings = pings.unionByName(
            warehouse.read(tables.DELIVERIES), allowMissingColumns=True
        )
    return pings


def build_to_gold(
    warehouse: Warehouse, rules: DataFrame, gap_ms: int = sessions.DEFAULT_GAP_MS
) -> None:
    """Build quality, silver and gold concurrently. Gold starts as soon as the silver pings are written."""

    def build_silver_and_gold() -> None:
        write_silver_pings(warehouse, gap_ms)
        run_concurrently(
            warehouse.spark,
            partial(_summarise_silver, warehouse),
            partial(build_gold, warehouse),
        )

    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            build_silver_and_gold,
            partial(build_quality, warehouse, rules),
        )


def build_quality(warehouse: Warehouse, rules: DataFrame) -> None:
    """Run all checks against the columns present in bronze and publish the quality tables."""
    pings = read_bronze(warehouse)
    columns = quality.get_columns_to_profile(pings)
    applicable_rules = collect_rules_for_columns(rules, columns)
    high_water_mark = 0
    if warehouse.has(tables.DELIVERIES):
        (high_water_mark,) = (
            warehouse.read(tables.DELIVERIES)
            .selectExpr("coalesce(max(load_seq), 0)")
            .first()
        )
    options = {
        "columns": columns,
        "rules": list(map(asdict, applicable_rules)),
        "counted_through": high_water_mark,
    }
    counts = tallies.compute_check_counts(
        pings,
        warehouse.write(tables.TRIP_COUNTS, tallies.trip_counts(pings)),
        columns,
        applicable_rules,
    )
    publish_quality(warehouse, warehouse.write(tables.TALLY, counts, **options))


def publish_quality(warehouse: Warehouse, counts: DataFrame) -> None:
    """Write the structural and dropout tables, the scorecard, its CSV copy and the score from persisted counts."""
    scorecard = tallies.to_scorecard(counts)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            tables.STRUCTURAL, tallies.to_structural_checks(counts)
        ),
        lambda: warehouse.write(tables.DROPOUTS, tallies.to_dropout_runs(counts)),
        lambda: warehouse.write(tables.SCORECARD, scorecard),
        lambda: warehouse.write(tables.SCORE, quality.overall_score(scorecard)),
        lambda: warehouse.publish_csv(
            tables.csv_table_name(tables.SCORECARD),
            scorecard,
            [*quality.FILE_KEY, *quality.CHECK_KEY],
        ),
    )


def build_silver(warehouse: Warehouse, gap_ms: int = sessions.DEFAULT_GAP_MS) -> None:
    """Write the cleaned pings, the session summaries and their validation against the recorded trips."""
    write_silver_pings(warehouse, gap_ms)
    _summarise_silver(warehouse)


def _summarise_silver(warehouse: Warehouse) -> None:
    warehouse.write(tables.TRIPS, sessions.validate_trips(write_sessions(warehouse)))


def write_silver_pings(
    warehouse: Warehouse, gap_ms: int = sessions.DEFAULT_GAP_MS
) -> DataFrame:
    return warehouse.write(
        tables.SILVER,
        sessions.silver_pings(read_bronze(warehouse), gap_ms),
        gap_ms=gap_ms,
    )


def write_sessions(warehouse: Warehouse) -> DataFrame:
    return warehouse.write(
        tables.SESSIONS, sessions.summarise_sessions(warehouse.read(tables.SILVER))
    )


def build_gold(warehouse: Warehouse) -> None:
    """Write the plug-in sessions and their energy, and the efficiency and HVAC power per temperature band."""
    silver = warehouse.read(tables.SILVER)
    plugins = plugin_vehicles(warehouse.read(tables.VEHICLES))
    plugin_sessions = warehouse.write(
        tables.PLUGIN_SESSIONS, energy.aggregate_plugin_sessions(silver, plugins)
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_efficiency(
            warehouse,
            warehouse.write(
                tables.ENERGY, energy.compute_session_energy(plugin_sessions)
            ),
        ),
        lambda: write_hvac(warehouse, plugin_sessions),
    )


def write_efficiency(warehouse: Warehouse, session_energy: DataFrame) -> DataFrame:
    efficiency = warehouse.write(
        tables.EFFICIENCY, energy.efficiency_by_temp(session_energy)
    )
    warehouse.publish_csv(
        tables.csv_table_name(tables.EFFICIENCY), efficiency, ["temp_band"]
    )
    return efficiency


def write_hvac(warehouse: Warehouse, plugin_sessions: DataFrame) -> DataFrame:
    return warehouse.write(tables.HVAC, energy.hvac_by_temp(plugin_sessions))


def build_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish all chart datasets and return them keyed by name."""
    read = warehouse.read
    pings = read_bronze(warehouse)
    scorecard = read(tables.SCORECARD)
    session_energy = read(tables.ENERGY)
    file_stats = read(tables.STRUCTURAL)
    builders = {
        "top_null_columns": lambda: reports.top_null_columns(scorecard),
        "violation_rates": lambda: reports.violation_rates(scorecard),
        "sessions_per_trip": lambda: reports.sessions_per_trip(read(tables.TRIPS)),
        "duration_histogram": lambda: reports.duration_histogram(read(tables.SESSIONS)),
        "efficiency_with_hvac": lambda: reports.efficiency_with_hvac(
            read(tables.EFFICIENCY), read(tables.HVAC)
        ),
        "drivetrain_efficiency": lambda: reports.drivetrain_efficiency(session_energy),
        "null_rate_matrix": lambda: reports.null_rate_matrix(
            scorecard, quality.get_columns_to_profile(pings)
        ),
        "energy_vs_distance": lambda: reports.energy_vs_distance(session_energy),
        "soc_curve": lambda: reports.soc_curve(read(tables.SILVER), session_energy),
        "weekly_volume": lambda: reports.weekly_volume(file_stats, "n_rows"),
        "gps_sample": lambda: sample_positions(
            pings, n_pings=file_stats.selectExpr(total("n_rows")).first()[0]
        ),
    }
    return _publish_tables(warehouse, tables.report, builders)


def build_export(warehouse: Warehouse) -> DataFrame:
    """Publish the denormalised session table and four supporting tables for dashboards. Return the session table."""
    read = warehouse.read
    supporting_tables = (
        tables.VEHICLES,
        tables.SCORECARD,
        tables.EFFICIENCY,
        tables.HVAC,
    )
    builders = {table: partial(read, table) for table in supporting_tables}
    builders["sessions"] = lambda: denormalise_sessions(
        read(tables.SESSIONS), read(tables.VEHICLES), read(tables.ENERGY)
    )
    return _publish_tables(warehouse, tables.served, builders)["sessions"]


def _publish_tables(
    warehouse: Warehouse,
    get_path: Callable[[str], str],
    builders: dict[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    def publish(name: str) -> DataFrame:
        return warehouse.publish(
            get_path(name), builders[name](), _REPORT_SORT_KEYS.get(name, ())
        )

    return dict(
        zip(
            builders,
            run_concurrently(
                warehouse.spark, *(partial(publish, name) for name in builders)
            ),
        )
    )
