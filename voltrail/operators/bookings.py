"""Reconcile scooter telemetry with bookings from the rental app.

Rides and bookings are read more than once here, so both should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.limits import null_if_out_of_range
from voltrail.functions.numbers import round_half_up
from voltrail.functions.rows import to_aliased_columns
from voltrail.operators.energy import HAS_MIN_DISTANCE
from voltrail.operators.scooters import IS_PLAUSIBLE_RIDE, RIDE_KEY
from voltrail.scaling.intervals import IntervalOverlaps
from voltrail.scaling.joins import Lookup
from voltrail.scaling.ranges import Events, Intervals, aggregate_within_intervals
from voltrail.scaling.ranking import get_top_k

# Excludes open bookings and those that end before they start, as neither has a valid interval.
IS_VALID_BOOKING = "ended_at >= started_at"


def match_rides(rides: DataFrame, bookings: DataFrame) -> IntervalOverlaps:
    """Match rides to the valid bookings for the same scooter that overlap them in time."""
    ride_intervals = Intervals(rides, "ride_start", "ride_end")
    return IntervalOverlaps(
        ride_intervals,
        _get_valid_intervals(bookings),
        "scooter_id",
        "ride_id",
        amount="distance_km",
    )


def validate_bookings(matches: IntervalOverlaps, bookings: DataFrame) -> DataFrame:
    """Summarise each booking's overlapping rides and classify whether the match is one-to-one."""
    verdict = """
        CASE WHEN n_overlaps IS NULL THEN 'unusable'
             WHEN n_overlaps = 0 THEN 'no_telemetry'
             WHEN n_overlaps > 1 THEN 'split_by_gap'
             WHEN is_one_to_one THEN 'matches_ride'
             ELSE 'shared_ride' END
    """
    result_exprs = {
        "n_matches": "coalesce(n_overlaps, 0)",
        "matched_km": "coalesce(amount, 0)",
        "verdict": verdict,
    }
    per_booking = (
        bookings.select("ride_id", "scooter_id")
        .distinct()
        .join(matches.per_other(), "ride_id", "left")
    )
    return per_booking.select(
        "ride_id", "scooter_id", *to_aliased_columns(result_exprs)
    )


def find_unbooked_rides(rides: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return rides that meet the minimum distance and overlap no booking."""
    moving_rides = rides.filter(HAS_MIN_DISTANCE).select(
        *RIDE_KEY, "ride_end", "n_pings", "distance_km"
    )
    return moving_rides.join(
        match_rides(moving_rides, bookings).per_span().filter("n_overlaps = 0"),
        list(RIDE_KEY),
        "left_semi",
    )


def assign_ride_owners(matches: IntervalOverlaps, bookings: DataFrame) -> DataFrame:
    """Assign each booked ride the `ride_id` and `rider_id` of its longest-overlapping booking (lowest ID on ties)."""
    riders = bookings.select("ride_id", "rider_id").distinct()
    return Lookup(riders, ["ride_id"]).join(matches.longest())


def inefficient_riders(
    energy: DataFrame, owners: DataFrame, k: int = 100, min_km: float = 2
) -> DataFrame:
    """Return the top `k` riders by energy per kilometre over their plausible rides (see `assign_ride_owners`)."""
    assigned_rides = energy.filter(IS_PLAUSIBLE_RIDE).join(
        owners.filter("rider_id IS NOT NULL"), list(RIDE_KEY)
    )
    rider_aggs = {
        "n_rides": "count(*)",
        "total_km": "sum(distance_km)",
        "wh_per_km": round_half_up("sum(net_consumed_wh) / sum(distance_km)", 3),
    }
    riders = (
        assigned_rides.groupBy("rider_id")
        .agg(*to_aliased_columns(rider_aggs))
        .filter(f"total_km >= {min_km}")
    )
    return get_top_k(riders, [F.desc("wh_per_km"), "rider_id"], k)


def aggregate_booking_pings(messages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the ping count, time span and top speed per valid booking, using only the first copy of each ping."""
    booking_intervals = _get_valid_intervals(bookings)
    ping_aggs = {
        "n_pings": ("sum", "1L"),
        "first_ping": ("min", "event_time"),
        "last_ping": ("max", "event_time"),
        "max_speed_kmh": ("max", null_if_out_of_range("speed_kmh")),
    }
    pings = Events(
        messages.filter("event_time IS NOT NULL"), "event_time", "ingest_seq"
    )
    ping_stats = aggregate_within_intervals(
        booking_intervals, "ride_id", pings, "scooter_id", ping_aggs
    ).fillna({"n_pings": 0})
    return booking_intervals.rows.select("ride_id", "scooter_id", "rider_id").join(
        ping_stats, "ride_id"
    )


def _get_valid_intervals(bookings: DataFrame) -> Intervals:
    return Intervals(
        bookings.filter(IS_VALID_BOOKING).distinct(), "started_at", "ended_at"
    )
