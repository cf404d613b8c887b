"""End-to-end warehouse jobs: full runs, per-layer runs and incremental refreshes after a late delivery."""

from collections.abc import Mapping
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from voltrail.functions.rows import to_aliased_columns, text
from voltrail.plans import corrections, layers, refresh, tables
from voltrail.plans.concurrency import run_concurrently
from voltrail.queries import energy, fleet, landing, quality, sessions
from voltrail.queries.sessions import create_warehouse_from_pings
from voltrail.scaling.joins import Lookup
from voltrail.sources.inputs import read_with_inferred_schema, read_table, read_vehicles
from voltrail.sources.logs import logs_from_table
from voltrail.sources.scratch import materialize
from voltrail.sources.warehouse import Warehouse

_LAYER_TABLES = (
    *(
        tables.VEHICLES,
        tables.STRUCTURAL,
        tables.DROPOUTS,
        tables.SCORECARD,
        tables.SCORE,
    ),
    *(
        tables.SILVER,
        tables.SESSIONS,
        tables.TRIPS,
        tables.ENERGY,
        tables.EFFICIENCY,
        tables.HVAC,
    ),
)


class _InjectedFailure(Exception):
    """Raised deliberately to simulate a failure during a run."""


def warehouse_full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every layer, from the raw logs and vehicle sheets to the export, and return the efficiency table."""
    warehouse = Warehouse(spark, out_dir)
    open_logs = partial(logs_from_table, read_table(spark, data_dir, "log_lines"))
    inputs = layers.PipelineInputs(
        read_vehicles(spark, data_dir),
        read_table(spark, data_dir, "range_rules"),
        open_logs,
    )
    layers.run(warehouse, inputs)
    return warehouse.read(tables.EFFICIENCY)


def layer_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the layers one by one, inject a failure into silver, recover, and return each table's row count."""

    def fail_after_silver_pings(table: str) -> None:
        if table == tables.SILVER:
            raise _InjectedFailure

    bronze = {tables.BRONZE: read_with_inferred_schema(spark, data_dir, "pings")}
    warehouse = Warehouse(spark, out_dir, external=bronze)
    inputs = layers.PipelineInputs(
        read_vehicles(spark, data_dir), read_table(spark, data_dir, "range_rules")
    )
    for layer in ("quality", "silver", "gold"):
        layers.run(warehouse, inputs, layer)
    with suppress(_InjectedFailure):
        layers.run(
            Warehouse(
                spark,
                warehouse.root,
                external=bronze,
                after_write=fail_after_silver_pings,
            ),
            inputs,
            "silver",
        )
    for layer in ("silver", "gold"):
        layers.run(warehouse, inputs, layer)
    return _count_table_rows(
        spark, "table_name", {table: warehouse.read(table) for table in _LAYER_TABLES}
    )


def sessions_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the denormalised session table and four related tables for dashboards, and return the sessions."""
    return layers.build_export(_build_warehouse_to_gold(spark, data_dir, out_dir))


def report_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every chart's dataset and return row counts for all except the random GPS sample."""
    datasets = layers.build_reports(_build_warehouse_to_gold(spark, data_dir, out_dir))
    return _count_table_rows(
        spark,
        "dataset",
        {name: df for name, df in datasets.items() if name != "gps_sample"},
    )


def upsert_resent_pings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a late delivery of corrected and missing pings into the stored pings."""
    warehouse = Warehouse(spark, out_dir)
    corrections.initialise_corrected_pings(
        warehouse, read_table(spark, data_dir, "pings")
    )
    corrections.upsert_delivery(warehouse, read_table(spark, data_dir, "resent_pings"))
    return warehouse.read(tables.CORRECTED)


def refresh_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the quality layer, then refresh it with a late delivery."""
    warehouse = create_warehouse_from_pings(spark, data_dir, out_dir)
    layers.build_quality(warehouse, read_table(spark, data_dir, "range_rules"))
    refresh.refresh_quality(warehouse, _add_late_delivery(warehouse, data_dir))
    return warehouse.read(tables.SCORECARD)


def refresh_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the silver layer, then rebuild only the trips affected by a late delivery."""
    warehouse = create_warehouse_from_pings(spark, data_dir, out_dir)
    layers.build_silver(warehouse)
    affected_trips = refresh.refresh_silver(
        warehouse, _add_late_delivery(warehouse, data_dir)
    ).keys
    trip_flags = Lookup(
        affected_trips.rows.selectExpr("*", "true AS trip_touched"), affected_trips.keys
    )
    return trip_flags.join(
        warehouse.read(tables.SESSIONS), "left", is_stored=True
    ).fillna({"trip_touched": False})


def refresh_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build silver and gold, apply a late delivery, and return the efficiency metrics before and after."""
    warehouse = create_warehouse_from_pings(spark, data_dir, out_dir)
    # A previous run may have left its delivery in the warehouse directory; the baseline must exclude it.
    pings = warehouse.read(tables.BRONZE)
    baseline_warehouse = Warehouse(
        spark,
        warehouse.root,
        external={tables.BRONZE: pings, tables.DELIVERIES: pings.limit(0)},
    )
    _build_silver_and_gold(baseline_warehouse, data_dir)

    baseline_exprs = (
        "temp_band",
        "n_sessions AS n_sessions_before",
        "avg_wh_per_km AS avg_wh_per_km_before",
    )
    baseline = materialize(
        warehouse.read(tables.EFFICIENCY).selectExpr(*baseline_exprs)
    )
    refresh.refresh_gold(
        warehouse,
        refresh.refresh_silver(warehouse, _add_late_delivery(warehouse, data_dir)),
    )
    return (
        warehouse.read(tables.EFFICIENCY)
        .join(baseline, "temp_band", "left")
        .fillna({"n_sessions_before": 0})
    )


def refresh_serving(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build every layer, propagate a late delivery to the export, and read the export as a dashboard would."""
    warehouse = _build_warehouse_to_gold(spark, data_dir, out_dir)
    run_concurrently(
        spark,
        partial(layers.build_reports, warehouse),
        partial(layers.build_export, warehouse),
    )
    refresh.apply_delivery(
        warehouse, read_with_inferred_schema(spark, data_dir, "resent_pings"), number=1
    )
    return spark.read.parquet(warehouse.path(tables.FLAT_SESSIONS))


def _build_warehouse_to_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    warehouse = create_warehouse_from_pings(spark, data_dir, out_dir)
    warehouse.write(tables.VEHICLES, read_vehicles(spark, data_dir))
    layers.build_to_gold(warehouse, read_table(spark, data_dir, "range_rules"))
    return warehouse


def _build_silver_and_gold(warehouse: Warehouse, data_dir: str) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            tables.VEHICLES, read_vehicles(warehouse.spark, data_dir)
        ),
        lambda: layers.build_silver(warehouse),
    )
    layers.build_gold(warehouse)


def _add_late_delivery(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return refresh.add_delivery(
        warehouse,
        read_with_inferred_schema(warehouse.spark, data_dir, "resent_pings"),
        number=1,
    )


def _count_table_rows(
    spark: SparkSession, label_column: str, tables_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    # Seed each table name with a zero-count row so that empty tables still appear in the result.
    zero_counts = spark.sql(
        f"SELECT explode(array({', '.join(map(text, tables_by_name))})) AS {label_column}, 0L AS n_rows"
    )
    labelled_rows = (
        table.selectExpr(text(name), "1L") for name, table in tables_by_name.items()
    )
    return (
        reduce(DataFrame.union, labelled_rows, zero_counts)
        .groupBy(label_column)
        .agg(*to_aliased_columns({"n_rows": "sum(n_rows)"}))
    )


def _row_counts_sql(label_column: str, **statements: str) -> str:
    count_queries = (
        f"SELECT '{name}' AS {label_column}, count(*) AS n_rows FROM ({sql})"
        for name, sql in statements.items()
    )
    return "\nUNION ALL\n".join(count_queries)


def _after_delivery_sql(statement: str) -> str:
    return f"""
    WITH deliveries AS (SELECT 0 AS delivery, * FROM pings UNION ALL SELECT 1, * FROM resent_pings)
    SELECT * FROM (
        WITH pings AS (
            SELECT * EXCLUDE (delivery) REPLACE (row_number() OVER (ORDER BY delivery, load_seq) AS load_seq)
            FROM deliveries
        )
        SELECT * FROM ({statement})
    )
    """


WAREHOUSE_FULL_RUN_SQL = f"""
WITH pings AS (
    SELECT row_number() OVER (ORDER BY file_path, line_no) AS load_seq, * FROM ({landing.BRONZE_LANDING_SQL})
)
SELECT * FROM ({energy.EFFICIENCY_BY_TEMP_SQL})
"""

LAYER_RERUN_SQL = _row_counts_sql(
    "table_name",
    vehicle_dimension=fleet.VEHICLE_DIMENSION_SQL,
    structural_checks=quality.STRUCTURAL_CHECKS_SQL,
    dropout_runs=quality.DROPOUT_RUNS_SQL,
    quality_scorecard=quality.QUALITY_SCORECARD_SQL,
    quality_score=quality.QUALITY_SCORE_SQL,
    silver_pings=sessions.SILVER_PINGS_SQL,
    silver_sessions=sessions.SILVER_SESSIONS_SQL,
    trip_validation=sessions.TRIP_VALIDATION_SQL,
    gold_session_energy=energy.GOLD_SESSION_ENERGY_SQL,
    efficiency_by_temp=energy.EFFICIENCY_BY_TEMP_SQL,
    hvac_by_temp=energy.HVAC_BY_TEMP_SQL,
)

REPORT_DATASETS_SQL = _row_counts_sql(
    "dataset",
    top_null_columns=quality.TOP_NULL_COLUMNS_SQL,
    violation_rates=quality.VIOLATION_RATES_SQL,
    sessions_per_trip=sessions.SESSIONS_PER_TRIP_SQL,
    duration_histogram=sessions.DURATION_HISTOGRAM_SQL,
    efficiency_with_hvac=energy.EFFICIENCY_WITH_HVAC_SQL,
    drivetrain_efficiency=energy.DRIVETRAIN_EFFICIENCY_SQL,
    null_rate_matrix=quality.NULL_RATE_MATRIX_SQL,
    energy_vs_distance=energy.ENERGY_VS_DISTANCE_SQL,
    soc_curve=energy.SOC_CURVE_SQL,
    weekly_volume=quality.WEEKLY_VOLUME_SQL,
)

SESSIONS_EXPORT_SQL = f"""
WITH battery AS (
    SELECT session_key, discharge_wh, regen_wh, net_consumed_wh, soc_drop_pct, soc_pct_per_km, wh_per_km
    FROM ({energy.GOLD_SESSION_ENERGY_SQL})
)
SELECT * FROM ({sessions.SILVER_SESSIONS_SQL})
NATURAL LEFT JOIN ({fleet.VEHICLE_DIMENSION_SQL}) NATURAL LEFT JOIN battery
"""

UPSERT_RESENT_PINGS_SQL = """
SELECT * EXCLUDE (is_resent),
       CASE WHEN NOT is_resent THEN 'kept' WHEN bool_and(is_resent) OVER copies THEN 'inserted' ELSE 'updated' END
       AS origin
FROM (SELECT *, false AS is_resent FROM pings UNION ALL SELECT *, true FROM resent_pings)
WINDOW copies AS (PARTITION BY veh_id, trip, ts_ms)
QUALIFY row_number() OVER (copies ORDER BY is_resent DESC, if(is_resent, -load_seq, load_seq)) = 1
"""

REFRESH_SCORECARD_SQL = _after_delivery_sql(quality.QUALITY_SCORECARD_SQL)

REFRESH_SERVING_SQL = _after_delivery_sql(SESSIONS_EXPORT_SQL)

REFRESH_SESSIONS_SQL = f"""
SELECT *, EXISTS (
    SELECT * FROM resent_pings r WHERE r.veh_id IS NOT DISTINCT FROM s.veh_id AND r.trip IS NOT DISTINCT FROM s.trip
) AS trip_touched
FROM ({_after_delivery_sql(sessions.SILVER_SESSIONS_SQL)}) s
"""

REFRESH_GOLD_SQL = f"""
SELECT now.*, ifnull(earlier.n_sessions, 0) AS n_sessions_before, earlier.avg_wh_per_km AS avg_wh_per_km_before
FROM ({_after_delivery_sql(energy.EFFICIENCY_BY_TEMP_SQL)}) now
LEFT JOIN ({energy.EFFICIENCY_BY_TEMP_SQL}) earlier USING (temp_band)
"""
