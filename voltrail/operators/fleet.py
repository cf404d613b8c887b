"""Vehicle reference sheets and their reconciliation with telemetry.

The sheets are maintained manually and contain duplicate vehicles. Both sheets and pings are aggregated to one
row per vehicle before joining, which avoids join fan-out and key skew.
"""

from pyspark.sql import DataFrame

from voltrail.functions.numbers import percent
from voltrail.functions.rows import unpivot_records, to_aliased_columns, text
from voltrail.scaling.joins import Lookup
from voltrail.schema import DRIVETRAINS, PLUGIN_TYPES, SIGNALS


def fleet_mix(vehicles: DataFrame) -> DataFrame:
    """Count vehicle sheet rows per raw `engine_type` value."""
    return vehicles.groupBy("engine_type").agg(
        *to_aliased_columns({"n_vehicles": "count(*)"})
    )


def resolve_engine_types(vehicles: DataFrame) -> DataFrame:
    """Deduplicate to one row per listed vehicle, keeping its minimum `engine_type`."""
    return (
        vehicles.filter("veh_id IS NOT NULL")
        .groupBy("veh_id")
        .agg(*to_aliased_columns({"engine_type": "min(engine_type)"}))
    )


def get_unambiguous_drivetrains(vehicles: DataFrame) -> DataFrame:
    """Return the `listed_type` of each vehicle listed with exactly one distinct known drivetrain."""
    known_drivetrains = vehicles.filter(
        f"veh_id IS NOT NULL AND engine_type IN ({', '.join(map(text, DRIVETRAINS))})"
    )
    type_aggs = {
        "listed_type": "IF(min(engine_type) = max(engine_type), min(engine_type), NULL)"
    }
    return (
        known_drivetrains.groupBy("veh_id")
        .agg(*to_aliased_columns(type_aggs))
        .filter("listed_type IS NOT NULL")
    )


def plugin_vehicles(vehicles: DataFrame) -> Lookup:
    """Build a lookup of plug-in vehicles. A vehicle listed as both plug-in types resolves to 'EV'."""
    plugin_listings = vehicles.filter(
        f"engine_type IN ({', '.join(map(text, PLUGIN_TYPES))})"
    )
    return Lookup(
        resolve_engine_types(plugin_listings), ["veh_id"], plugin_listings.count()
    )


def compute_signal_coverage(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the percentage of pings and the number of vehicles that report each signal, per engine type."""
    non_null_aggs = {f"present_{signal}": f"count({signal})" for signal in SIGNALS}
    per_vehicle = pings.groupBy("veh_id").agg(
        *to_aliased_columns({"n_pings": "count(*)", **non_null_aggs})
    )

    type_aggs = {name: f"sum({name})" for name in ("n_pings", *non_null_aggs)}
    type_aggs |= {
        f"vehicles_{signal}": f"count_if(present_{signal} > 0 AND veh_id IS NOT NULL)"
        for signal in SIGNALS
    }
    per_type = (
        per_vehicle.join(resolve_engine_types(vehicles), "veh_id", "left")
        .groupBy("engine_type")
        .agg(*to_aliased_columns(type_aggs))
    )

    coverage = unpivot_records(
        "signal string, n_pings bigint, n_present bigint, present_pct double, n_vehicles_reporting bigint",
        (
            (
                text(name),
                "n_pings",
                f"present_{name}",
                percent(f"present_{name}", "n_pings"),
                f"vehicles_{name}",
            )
            for name in SIGNALS
        ),
    )
    return per_type.select("engine_type", coverage)


def reconcile_fleet(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Report whether each vehicle ID appears in the pings, the vehicle sheets, or both."""
    ping_counts = (
        pings.filter("veh_id IS NOT NULL")
        .groupBy("veh_id")
        .agg(*to_aliased_columns({"n_pings": "count(*)"}))
    )
    listing_aggs = {
        "n_listings": "count(*)",
        "n_engine_types": "count(DISTINCT engine_type)",
    }
    listing_counts = (
        vehicles.filter("veh_id IS NOT NULL")
        .groupBy("veh_id")
        .agg(*to_aliased_columns(listing_aggs))
    )
    return ping_counts.join(listing_counts, "veh_id", "full").selectExpr(
        "veh_id",
        *(f"coalesce({name}, 0) AS {name}" for name in ("n_pings", *listing_aggs)),
        "CASE WHEN n_listings IS NULL THEN 'unlisted' WHEN n_pings IS NULL THEN 'silent' ELSE 'matched' END AS status",
    )


def roll_up_usage(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Roll up distance, moving time and idle time per file and engine type, per engine type, and overall."""
    sum_aggs = {name: f"sum({name})" for name in ("distance_km", "moving_s", "idle_s")}
    weekly_usage = sessions.groupBy("source_file", "veh_id").agg(
        *to_aliased_columns({"n_sessions": "count(*)", **sum_aggs})
    )
    rollup_aggs = {
        "grain": "CASE grouping_id() WHEN 0 THEN 'file_type' WHEN 1 THEN 'type' ELSE 'all' END",
        "n_sessions": "sum(n_sessions)",
        "n_vehicles": "count(DISTINCT veh_id)",
        **sum_aggs,
    }
    with_engine_type = weekly_usage.join(
        resolve_engine_types(vehicles), "veh_id", "left"
    )
    totals = with_engine_type.rollup("engine_type", "source_file").agg(
        *to_aliased_columns(rollup_aggs)
    )
    idle_pct = f"{percent('idle_s', 'moving_s + idle_s')} AS idle_pct"
    return totals.selectExpr(
        "grain",
        "source_file",
        "engine_type",
        "n_sessions",
        "n_vehicles",
        *sum_aggs,
        idle_pct,
    )
