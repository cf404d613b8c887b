"""Queries for the vehicle dimension and its telemetry coverage."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import fleet
from voltrail.plans import tables
from voltrail.queries.sessions import SILVER_SESSIONS_SQL, unstored_sessions
from voltrail.queries.sql import unpivot_readings
from voltrail.schema import SIGNALS
from voltrail.sources.inputs import read_table, read_vehicles
from voltrail.sources.warehouse import Warehouse


def vehicle_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the union of both vehicle sheets under one schema, leaving every row unchanged."""
    return Warehouse(spark, out_dir).write(
        tables.VEHICLES, read_vehicles(spark, data_dir)
    )


def fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed vehicles per engine type."""
    return fleet.fleet_mix(read_vehicles(spark, data_dir))


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal coverage per engine type, to distinguish expected sparsity from missing sensors."""
    return fleet.compute_signal_coverage(
        read_table(spark, data_dir, "pings"), read_vehicles(spark, data_dir)
    )


def fleet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vehicles that send pings with those listed in the vehicle sheets."""
    return fleet.reconcile_fleet(
        read_table(spark, data_dir, "pings"), read_vehicles(spark, data_dir)
    )


def fleet_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly distance, moving time and idle time per engine type, with subtotals."""
    return fleet.roll_up_usage(
        unstored_sessions(spark, data_dir), read_vehicles(spark, data_dir)
    )


VEHICLE_DIMENSION_SQL = """
SELECT vehid AS veh_id, vehicle_type AS engine_type, vehicle_class, generalized_weight AS weight FROM fuel_vehicles
UNION ALL
SELECT vehid, enginetype, vehicle_class, generalized_weight FROM plugin_vehicles
"""

FLEET_MIX_SQL = f"SELECT engine_type, count(*) AS n_vehicles FROM ({VEHICLE_DIMENSION_SQL}) GROUP BY ALL"

_TYPES = f"(SELECT veh_id, min(engine_type) AS engine_type FROM ({VEHICLE_DIMENSION_SQL}) GROUP BY veh_id)"

SIGNAL_COVERAGE_SQL = f"""
SELECT engine_type, name AS signal, count(*) AS n_pings, count(reading) AS n_present,
       1e2 * n_present / n_pings AS present_pct,
       count(DISTINCT veh_id) FILTER (reading IS NOT NULL) AS n_vehicles_reporting
FROM {unpivot_readings("pings", "veh_id", SIGNALS)} LEFT JOIN {_TYPES} USING (veh_id) GROUP BY engine_type, name
"""

FLEET_RECONCILIATION_SQL = f"""
SELECT veh_id, count(load_seq) AS n_pings, count(*) - count(load_seq) AS n_listings,
       count(DISTINCT engine_type) AS n_engine_types,
       CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_pings = 0 THEN 'silent' ELSE 'matched' END AS status
FROM (SELECT veh_id, load_seq FROM pings UNION ALL BY NAME SELECT * FROM ({VEHICLE_DIMENSION_SQL}))
WHERE veh_id IS NOT NULL GROUP BY veh_id
"""

FLEET_USAGE_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(engine_type) = 1 THEN 'all' WHEN grouping(source_file) = 1 THEN 'type' ELSE 'file_type' END
       AS grain,
       source_file, engine_type, count(*) AS n_sessions, count(DISTINCT veh_id) AS n_vehicles,
       sum(s.distance_km) AS distance_km, sum(s.moving_s) AS moving_s, sum(s.idle_s) AS idle_s,
       100 * sum(s.idle_s) / nullif(sum(s.moving_s + s.idle_s), 0) AS idle_pct
FROM ({SILVER_SESSIONS_SQL}) s LEFT JOIN {_TYPES} USING (veh_id)
GROUP BY ROLLUP (engine_type, source_file) HAVING count(*) > 0
"""
