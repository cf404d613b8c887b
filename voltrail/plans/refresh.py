"""Incrementally refresh the persisted layers with a late delivery of pings, without rebuilding unaffected data.

Affected trips are recomputed from bronze and their rows replaced. Each delivery's delta to the quality check
counts is stored as its own batch. Every step is therefore idempotent, whether it is retried after a failure or
rerun by mistake.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.rows import union_by_name
from voltrail.operators import energy, sessions, tallies
from voltrail.operators.fleet import plugin_vehicles
from voltrail.plans import layers, tables
from voltrail.plans.concurrency import run_concurrently
from voltrail.scaling.joins import Lookup
from voltrail.scaling.pruning import build_range_predicate
from voltrail.schema import TRIP_KEY
from voltrail.sources.rules import RangeRule
from voltrail.sources.scratch import materialize, scratch_scope
from voltrail.sources.warehouse import Warehouse

# The minimum `load_seq` for deliveries, so that they sort last even if bronze is reloaded.
_FIRST_LATE_SEQ = 2**62


@dataclass(frozen=True)
class RebuiltTrips:
    """The `keys` of the trips affected by a delivery, and all of their currently stored `silver` pings."""

    keys: Lookup
    silver: DataFrame


def apply_delivery(warehouse: Warehouse, pings: DataFrame, number: int) -> None:
    """Append a delivery to bronze and refresh all downstream layers, including reports and export."""
    with scratch_scope(warehouse.spark):
        delivery = add_delivery(warehouse, pings, number)
        run_concurrently(
            warehouse.spark,
            lambda: refresh_quality(warehouse, delivery),
            lambda: refresh_gold(warehouse, refresh_silver(warehouse, delivery)),
        )
        run_concurrently(
            warehouse.spark,
            lambda: layers.build_reports(warehouse),
            lambda: layers.build_export(warehouse),
        )


def add_delivery(warehouse: Warehouse, pings: DataFrame, number: int) -> DataFrame:
    """Append pings to bronze, ordered after the logs and all deliveries with a lower `number`.

    `load_seq` is offset, preserving its order. Adding the same delivery under the same number is idempotent.
    """
    if not pings.filter("load_seq IS NULL OR source_file IS NULL").isEmpty():
        raise ValueError("every ping of a delivery needs a load_seq and a source_file")
    bronze = existing = layers.read_landed(warehouse)
    if warehouse.has(tables.DELIVERIES):
        batch_ids = warehouse.batches(tables.DELIVERIES)
        if number not in batch_ids and any(number < batch_id for batch_id in batch_ids):
            raise ValueError(f"a new delivery needs a number above {max(batch_ids)}")
        existing = bronze.unionByName(
            warehouse.read(tables.DELIVERIES, before_batch=number),
            allowMissingColumns=True,
        )
    combined = existing.unionByName(
        pings.selectExpr("load_seq", "true AS is_new"), allowMissingColumns=True
    )
    # Predicate pushdown uses Parquet statistics to skip the landed pings without reading them.
    late_pings = combined.filter(f"is_new OR load_seq >= {_FIRST_LATE_SEQ}")
    max_existing_seq, min_new_seq = late_pings.selectExpr(
        "max(IF(is_new, NULL, load_seq))", "min(IF(is_new, load_seq, NULL))"
    ).first()
    start_seq = _FIRST_LATE_SEQ if max_existing_seq is None else max_existing_seq + 1
    resequenced = pings.withColumn(
        "load_seq", F.col("load_seq") - (min_new_seq or 0) + start_seq
    )
    # Union with an empty bronze DataFrame to align the delivery with bronze's columns and types.
    warehouse.append(
        tables.DELIVERIES,
        bronze.limit(0).unionByName(resequenced, allowMissingColumns=True),
        number,
    )
    return warehouse.read(tables.DELIVERIES, before_batch=number + 1).filter(
        f"load_seq >= {start_seq}"
    )


def refresh_quality(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Update the per-file check counts with a stored delivery, using the rules that the layer was built with."""
    options = warehouse.options(tables.TALLY)
    min_seq, max_seq = delivery.selectExpr("min(load_seq)", "max(load_seq)").first()
    if min_seq is None:
        return
    # Duplicate, out-of-order and dropout checks depend on the trip's prior pings across all files.
    file_indexes = warehouse.read(tables.TRIP_COUNTS), warehouse.read(tables.DELIVERIES)
    trip_pings = read_trip_pings(
        warehouse, Lookup.of_keys(delivery, TRIP_KEY), *file_indexes
    )
    prior_pings = materialize(
        trip_pings.filter(f"load_seq < {min_seq}").select(*tallies.SEQUENCE_COLUMNS)
    )
    delta = tallies.compute_delivery_delta(
        delivery,
        prior_pings,
        options["columns"],
        [RangeRule(**rule) for rule in options["rules"]],
    )
    warehouse.append(
        tables.LATE_TALLIES,
        delta.withColumn("last_load_seq", F.lit(max_seq)),
        batch=min_seq,
    )

    # Avoid double counting deliveries that were already in bronze when the layer was built.
    uncounted_deltas = warehouse.read(tables.LATE_TALLIES).filter(
        F.col("last_load_seq") > options["counted_through"]
    )
    layers.publish_quality(
        warehouse,
        materialize(
            tallies.merge_check_counts(warehouse.read(tables.TALLY), uncounted_deltas)
        ),
    )


def refresh_silver(warehouse: Warehouse, delivery: DataFrame) -> RebuiltTrips:
    """Rebuild the trips affected by a stored delivery, using the gap threshold that silver was built with."""
    for table in (tables.SILVER, tables.SESSIONS, tables.TRIPS):
        warehouse.compact(table, if_due=True)
    trip_keys = Lookup.of_keys(delivery, TRIP_KEY)
    # The session table identifies the source files that contain these trips' deduplicated pings.
    pings = read_trip_pings(
        warehouse, trip_keys, warehouse.read(tables.SESSIONS), delivery
    )

    gap_ms = warehouse.options(tables.SILVER)["gap_ms"]
    silver = warehouse.patch(
        tables.SILVER, sessions.silver_pings(pings, gap_ms), trip_keys
    )
    summaries = warehouse.patch(
        tables.SESSIONS, sessions.summarise_sessions(silver), trip_keys
    )
    warehouse.patch(tables.TRIPS, sessions.validate_trips(summaries), trip_keys)
    return RebuiltTrips(trip_keys, silver)


def refresh_gold(warehouse: Warehouse, trips: RebuiltTrips) -> None:
    """Update gold for the rebuilt trips. Temperature band tables are derived from stored sessions, not from pings."""
    for table in (tables.PLUGIN_SESSIONS, tables.ENERGY):
        warehouse.compact(table, if_due=True)
    plugins = plugin_vehicles(warehouse.read(tables.VEHICLES))
    plugin_sessions = warehouse.patch(
        tables.PLUGIN_SESSIONS,
        energy.aggregate_plugin_sessions(trips.silver, plugins),
        trips.keys,
    )

    def refresh_energy() -> None:
        warehouse.patch(
            tables.ENERGY, energy.compute_session_energy(plugin_sessions), trips.keys
        )
        layers.write_efficiency(warehouse, warehouse.read(tables.ENERGY))

    def refresh_hvac() -> None:
        layers.write_hvac(warehouse, warehouse.read(tables.PLUGIN_SESSIONS))

    run_concurrently(warehouse.spark, refresh_energy, refresh_hvac)


def read_trip_pings(
    warehouse: Warehouse, trip_keys: Lookup, *file_indexes: DataFrame
) -> DataFrame:
    """Read the bronze pings for `trip_keys`, using `file_indexes` to map the trips to their source files.

    The scan is pruned to those files' partitions and to the row groups that may contain the trips' vehicles.
    """
    trip_files = trip_keys.matching(
        union_by_name(*(df.select(*TRIP_KEY, "source_file") for df in file_indexes))
    )
    file_names = [
        name for (name,) in trip_files.select("source_file").distinct().collect()
    ]
    candidate_pings = layers.read_bronze(warehouse).filter(
        F.col("source_file").isin(file_names)
    )
    return trip_keys.matching(
        candidate_pings.filter(build_range_predicate(trip_keys.rows, "veh_id"))
    )
