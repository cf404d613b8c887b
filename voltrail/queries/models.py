"""Model-based queries: range limits, forecasts, driving profiles and sensor fault detection."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.models import consumption, drivetrain, limits, profiles, routes, sensors
from voltrail.queries.energy import plan_silver_and_plugins, plan_session_energy
from voltrail.queries.sessions import unstored_sessions
from voltrail.schema import SIGNALS
from voltrail.sources.inputs import read_table, read_vehicles
from voltrail.sources.rules import default_rules, collect_rules_for_columns


def suggested_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest range limits from the readings after clipping outliers."""
    return limits.suggest_range_rules(read_table(spark, data_dir, "pings"))


def range_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the range on a full charge at five outside temperatures, for each plug-in drivetrain."""
    return consumption.estimate_range_by_temperature(
        plan_session_energy(spark, data_dir)
    )


def energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict battery energy per session for a holdout of every fifth trip, training on the rest."""
    vehicles = read_vehicles(spark, data_dir)
    return consumption.forecast_energy(
        plan_session_energy(spark, data_dir), vehicles, is_held_out="trip % 5 = 0"
    )


def drive_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into four driving profiles, so that efficiency can be compared across similar sessions."""
    return profiles.cluster_drive_profiles(unstored_sessions(spark, data_dir))


def drivetrain_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict drivetrains for vehicles with missing or conflicting listings, and for every fifth as a holdout."""
    pings = read_table(spark, data_dir, "pings")
    vehicles = read_vehicles(spark, data_dir)
    return drivetrain.predict_drivetrains(pings, vehicles, is_held_out="veh_id % 5 = 0")


def route_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plug-in sessions by route and rank the clusters by energy per kilometre."""
    return routes.cluster_route_families(*plan_silver_and_plugins(spark, data_dir))


def in_range_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck or drifting sensors whose readings pass the default range rules, per trip and signal."""
    pings = read_table(spark, data_dir, "pings")
    vehicles = read_vehicles(spark, data_dir)
    return sensors.assess_sensors(
        pings, vehicles, collect_rules_for_columns(default_rules(spark), SIGNALS)
    )
