"""Maintain the corrected pings table, for consumers that need corrections to supersede the original records."""

from pyspark.sql import DataFrame

from voltrail.operators.cleaning import deduplicate_by_key
from voltrail.plans.tables import CORRECTED
from voltrail.scaling.joins import Lookup, join_null_safe
from voltrail.schema import PING_KEY
from voltrail.sources.scratch import scratch_scope
from voltrail.sources.warehouse import Warehouse


def initialise_corrected_pings(warehouse: Warehouse, pings: DataFrame) -> None:
    """Initialise the table with the first-loaded record for each ping key."""
    deduplicated = deduplicate_by_key(pings, PING_KEY, "load_seq")
    warehouse.write(
        CORRECTED, deduplicated.drop("n_copies").selectExpr("*", "'kept' AS origin")
    )


def upsert_delivery(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Upsert a delivery's latest record per ping key. `origin` indicates whether the key was in the initial load."""
    with scratch_scope(warehouse.spark):
        warehouse.compact(CORRECTED, if_due=True)
        keys = Lookup.of_keys(delivery, PING_KEY)
        existing = keys.matching(warehouse.read(CORRECTED).select(*PING_KEY, "origin"))
        latest = deduplicate_by_key(delivery, PING_KEY, "load_seq", latest=True).drop(
            "n_copies"
        )
        # Preserve 'inserted' on previously inserted rows so that the upsert is idempotent.
        origin = "IF(origin IN ('kept', 'updated'), 'updated', 'inserted') AS origin"
        changes = join_null_safe(latest, existing, PING_KEY, "left").selectExpr(
            *latest.columns, origin
        )
        warehouse.patch(CORRECTED, changes, keys)
