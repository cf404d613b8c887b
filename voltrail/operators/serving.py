"""Denormalised fact tables for dashboards."""

from pyspark.sql import DataFrame

from voltrail.operators.scooters import RIDE_KEY
from voltrail.scaling.joins import Lookup
from voltrail.schema import SESSION_KEY_COLUMNS

_VEHICLE_COLUMNS = ("engine_type", "vehicle_class", "weight")
_SESSION_ENERGY_COLUMNS = (
    "discharge_wh",
    "regen_wh",
    "net_consumed_wh",
    "soc_drop_pct",
    "soc_pct_per_km",
    "wh_per_km",
)
_RIDE_ENERGY_COLUMNS = (
    "soc_drop_pct",
    "discharge_wh",
    "regen_wh",
    "net_consumed_wh",
    "wh_per_km",
)


def denormalise_sessions(
    sessions: DataFrame, vehicles: DataFrame, energy: DataFrame
) -> DataFrame:
    """Left-join sessions to the vehicle and energy tables, producing one row per match.

    Unmatched sessions are kept with nulls. Energy is joined on the session key's component columns which,
    unlike the concatenated key, also distribute sessions with a null ID across partitions.
    """
    with_vehicles = Lookup(vehicles.filter("veh_id IS NOT NULL"), ["veh_id"]).join(
        sessions, "left", is_stored=True
    )
    with_energy = with_vehicles.join(
        energy.select(*SESSION_KEY_COLUMNS, *_SESSION_ENERGY_COLUMNS),
        list(SESSION_KEY_COLUMNS),
        "left",
    )
    return with_energy.select(
        *sessions.columns, *_VEHICLE_COLUMNS, *_SESSION_ENERGY_COLUMNS
    )


def denormalise_rides(
    rides: DataFrame, pings: DataFrame, energy: DataFrame, ride_bookings: DataFrame
) -> DataFrame:
    """Enrich each ride with the firmware and region of its first ping, plus its energy and booking if available."""
    first_pings = pings.filter("opens_ride").selectExpr(
        "scooter_id", "event_time AS ride_start", "firmware", "region_name"
    )
    for right_df in (
        first_pings,
        energy.select(*RIDE_KEY, *_RIDE_ENERGY_COLUMNS),
        ride_bookings,
    ):
        rides = rides.join(right_df, list(RIDE_KEY), "left")
    return rides
