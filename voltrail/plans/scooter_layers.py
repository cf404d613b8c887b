"""Layered batch job that turns scooter messages and app bookings into a denormalised ride table.

As in the car pipeline, each layer reads only stored upstream tables and overwrites only its own.
"""

from pyspark.sql import DataFrame

from voltrail.operators import bookings, scooters
from voltrail.operators.serving import denormalise_rides
from voltrail.operators.sessions import DEFAULT_GAP_MS
from voltrail.plans import tables
from voltrail.plans.concurrency import run_concurrently
from voltrail.schema import SCOOTER_SIGNALS
from voltrail.sources.rules import collect_rules_for_columns
from voltrail.sources.scratch import scratch_scope
from voltrail.sources.warehouse import Warehouse

LAYERS = ("quality", "silver", "gold", "export")


def run(
    warehouse: Warehouse,
    rules: DataFrame,
    layer: str = "all",
    *,
    gap_ms: int = DEFAULT_GAP_MS,
) -> None:
    """Build the given layer, or all layers in order. The warehouse must already contain messages and bookings."""
    if layer not in ("all", *LAYERS):
        raise ValueError(
            f"unknown layer {layer!r}; choose 'all' or one of {', '.join(LAYERS)}"
        )
    builders = {
        "quality": lambda: build_quality(warehouse, rules),
        "silver": lambda: build_silver(warehouse, gap_ms),
        "gold": lambda: build_gold(warehouse),
        "export": lambda: build_export(warehouse),
    }
    for name in LAYERS if layer == "all" else [layer]:
        with scratch_scope(warehouse.spark):
            builders[name]()


def build_quality(warehouse: Warehouse, rules: DataFrame) -> None:
    """Write the scorecard and the dropout runs per firmware version and region."""
    messages = warehouse.read(tables.MESSAGES)
    signal_rules = collect_rules_for_columns(rules, SCOOTER_SIGNALS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            tables.SCOOTER_HEALTH, scooters.scooter_health(messages, signal_rules)
        ),
        lambda: warehouse.write(
            tables.SCOOTER_DROPOUTS, scooters.summarise_scooter_dropouts(messages)
        ),
    )


def build_silver(warehouse: Warehouse, gap_ms: int = DEFAULT_GAP_MS) -> None:
    """Write the cleaned pings, ride summaries, booking validation results and ride-to-booking mapping."""
    pings = warehouse.write(
        tables.RIDE_PINGS,
        scooters.build_ride_pings(warehouse.read(tables.MESSAGES), gap_ms),
    )
    rides = warehouse.write(tables.RIDES, scooters.summarise_rides(pings))
    app_bookings = warehouse.read(tables.BOOKINGS)
    matches = bookings.match_rides(rides, app_bookings)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            tables.BOOKING_CHECKS, bookings.validate_bookings(matches, app_bookings)
        ),
        lambda: warehouse.write(
            tables.RIDE_OWNERS, bookings.assign_ride_owners(matches, app_bookings)
        ),
    )


def build_gold(warehouse: Warehouse) -> None:
    """Write energy per ride, then derive efficiency by temperature, pack degradation and inefficient riders."""
    energy = warehouse.write(
        tables.RIDE_ENERGY,
        scooters.compute_ride_energy(warehouse.read(tables.RIDE_PINGS)),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            tables.RIDE_EFFICIENCY, scooters.compute_ride_efficiency_by_temp(energy)
        ),
        lambda: warehouse.write(
            tables.PACK_DEGRADATION, scooters.estimate_pack_degradation(energy)
        ),
        lambda: warehouse.write(
            tables.RIDERS,
            bookings.inefficient_riders(energy, warehouse.read(tables.RIDE_OWNERS)),
        ),
    )


def build_export(warehouse: Warehouse) -> None:
    """Publish the denormalised ride table for dashboards."""
    sources = map(
        warehouse.read,
        (tables.RIDES, tables.RIDE_PINGS, tables.RIDE_ENERGY, tables.RIDE_OWNERS),
    )
    warehouse.publish(tables.FLAT_RIDES, denormalise_rides(*sources))
