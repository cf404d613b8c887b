"""Data quality audits of the pipeline's deduplication and distance calculations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltrail.functions.numbers import round_total, total
from voltrail.functions.rows import unpivot_records, to_aliased_columns, text
from voltrail.functions.times import HOUR_MS
from voltrail.operators.cleaning import deduplicate_by_key
from voltrail.operators.sessions import summarise_sessions
from voltrail.scaling.joins import Lookup, join_null_safe
from voltrail.schema import PING_KEY, SESSION_KEY_COLUMNS, SIGNALS, TRIP_KEY


def count_duplicate_conflicts(
    pings: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Measure the data lost per signal by keeping only the first copy of each duplicate ping.

    Of the `n_repeated` duplicate keys, `n_conflicting` have differing readings, and `n_lost` have a reading only
    in a later copy.
    """
    duplicate_keys = Lookup.computed_once(
        pings.groupBy(*PING_KEY).count().filter("count > 1"), PING_KEY
    )
    flag_aggs = {f"conflicts_{name}": f"min({name}) < max({name})" for name in signals}
    flag_aggs |= {
        f"lost_{name}": f"min_by({name}, load_seq) IS NULL AND count({name}) > 0"
        for name in signals
    }
    counts = unpivot_records(
        "signal string, n_repeated bigint, n_conflicting bigint, n_lost bigint",
        (
            (
                text(name),
                "count(*)",
                f"count_if(conflicts_{name})",
                f"count_if(lost_{name})",
            )
            for name in signals
        ),
    )
    return (
        duplicate_keys.matching(pings)
        .groupBy(*PING_KEY)
        .agg(*to_aliased_columns(flag_aggs))
        .select(counts)
    )


def audit_delivery(pings: DataFrame, delivery: DataFrame) -> DataFrame:
    """Count the late-arriving pings per source file that are unchanged, corrected, backfilled or in a new trip.

    The latest copy of each ping in `delivery` is compared with its first copy in the already loaded `pings`.
    """
    readings = f"struct({', '.join(SIGNALS)})"
    existing_pings = Lookup.of_keys(delivery, PING_KEY).matching(pings)
    first_loaded = existing_pings.groupBy(*PING_KEY).agg(
        *to_aliased_columns({"loaded": f"min_by({readings}, load_seq)"})
    )
    trips = (
        Lookup.of_keys(delivery, TRIP_KEY)
        .matching(pings)
        .groupBy(*TRIP_KEY)
        .agg(*to_aliased_columns({"n_in_trip": "count(*)"}))
    )

    latest = deduplicate_by_key(delivery, PING_KEY, "load_seq", latest=True)
    joined = join_null_safe(
        Lookup.computed_once(trips, TRIP_KEY).join(latest, "left"),
        first_loaded,
        PING_KEY,
        "left",
    )
    count_aggs = {
        "n_pings": "count(*)",
        "n_unchanged": f"count_if(loaded = {readings})",
        "n_corrected": f"count_if(loaded != {readings})",
        "n_filled_in": "count_if(loaded IS NULL AND n_in_trip IS NOT NULL)",
        "n_in_new_trips": "count_if(n_in_trip IS NULL)",
    }
    return joined.groupBy("source_file").agg(*to_aliased_columns(count_aggs))


def cross_check_distances(
    silver: DataFrame, tolerance: float = 0.25, min_coverage: float = 0.9
) -> DataFrame:
    """Compare GPS and speedometer distances for each session row where either exceeds 0.5 km.

    A distance is flagged as longer if it exceeds the other by more than the relative `tolerance`. A row is marked
    'too_sparse' if the fraction of pings with both a GPS fix and a speed is below `min_coverage`.
    """
    aggs = {
        "speedometer_km": round_total(f"{total('speed_kmh * dt_ms')} / {HOUR_MS}", 3),
        "coverage": "count(lat, lon, speed_kmh) / count(*)",
    }
    verdict = f"""
        CASE WHEN coverage < {min_coverage} THEN 'too_sparse'
             WHEN distance_km > {1 + tolerance} * speedometer_km THEN 'gps_longer'
             WHEN speedometer_km > {1 + tolerance} * distance_km THEN 'speedometer_longer'
             ELSE 'agrees' END AS verdict
    """
    moving_sessions = summarise_sessions(silver, aggs).filter(
        "greatest(distance_km, speedometer_km) > 0.5"
    )
    return moving_sessions.selectExpr(
        "source_file", *SESSION_KEY_COLUMNS, "distance_km", *aggs, verdict
    )
